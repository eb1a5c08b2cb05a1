"""Every operator on NULLs, empty and very long texts, repeated rows, extra columns and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidstack.llm import byte_pairs, chat, embeddings, language, packing, quality, sharding, simhash, token_counts, toxicity
from vidstack.llm.merges import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, fingerprint string"
# Made-up documents: missing, empty, blank, repeated and one of 60,000 words.
LONG = " ".join(f"word{i % 997}" for i in range(60_000))
ROWS = [(1, "A plain text, with <|endoftext|> inside.", "en", "x"), (2, None, None, None), (3, "", "en", None),
        (4, " \t\n", "en", None), (5, LONG, "en", None), (5, LONG, "en", None), (None, "No id, né à Köln 🙂", "fr", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, none):
    kept = simhash.near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 5]  # 2, 3 and 4 have no words
    assert simhash.near_duplicates(none).count() == 0


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 40, dtype=np.int64)
    bits = {int(seed) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
            for seed in seeds for _ in range(25)}
    found = simhash.close_pairs(spark.createDataFrame([(b,) for b in bits], "bits bigint"), 3).distinct().collect()
    assert {tuple(r) for r in found} == {(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 3}


def test_tokens_equal_the_tokenizers_library(docs, none):
    from tokenizers import Tokenizer
    words, letters = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    texts = [row[1] or "" for row in ROWS]
    rows = docs.select(token_counts.token_count(F.col("text"), words), byte_pairs.encoded(F.col("text"), letters).alias("i"))
    rows = rows.select("*", byte_pairs.decoded(F.col("i"), letters)).collect()
    assert [r[0] for r in rows] == [len(e.ids) for e in Tokenizer.from_file(words).encode_batch(texts, add_special_tokens=False)]
    assert [r[1] for r in rows] == [e.ids for e in Tokenizer.from_file(letters).encode_batch(texts, add_special_tokens=False)]
    assert [r[2] for r in rows] == texts
    assert none.select(byte_pairs.encoded(F.col("text"), letters)).count() == 0


def test_packing_is_gapless_and_whole(docs, none):
    pieces = packing.token_pieces(docs.where("doc_id is not null").distinct(), tokenizer_path("word_bpe_49k.json"))
    placed = packing.packed(pieces.drop("ids"))
    rows = placed.orderBy("sequence_id", "offset").collect()
    filled = {}
    for row in rows:
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 2048 and len(filled) == -(-sum(filled.values()) // 2048)
    joined = packing.sequences(pieces, placed).collect()
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in joined} == filled
    assert packing.pack_table(none).count() == 0


def test_long_pieces_are_filled_up_from_elsewhere(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_TOGETHER", 500)
    pieces = spark.range(0, 2000, 1, 4).selectExpr("id as doc_id", "0 as piece", "if(id < 1000, 1500L, 500L) as length")
    assert packing.packed(pieces).select("sequence_id").distinct().count() < 1060  # 1000 at best


def test_a_smallest_piece_gives_way_to_two():
    of_bin, _ = packing.best_two_fit(np.array([7, 2, 2, 1]), 10)
    assert sorted(np.bincount(of_bin, [7, 2, 2, 1]).tolist()) == [2, 10]


def test_quality_counts_and_filter(spark, docs, none):
    phrase = "one two three four five six seven eight"
    texts = [(1, f"{phrase} nine {phrase}\nsame line\nsame line # here\nsame line"), (2, None), (3, LONG)]
    table = spark.createDataFrame(texts, "doc_id int, text string")
    rows = table.select(*(v.alias(k) for k, v in quality.measures(F.col("text")).items())).collect()
    assert tuple(rows[0])[2:6] == (1, 1, 16, 4) and rows[0]["n_words"] == 25 and rows[0]["n_letters"] == rows[0]["word_chars"] - 1
    assert tuple(rows[1]) == (0,) * 7 and rows[2]["n_repeat_words"] == 60_000
    assert quality.good_documents(docs).columns == docs.columns and quality.good_documents(none).count() == 0


def test_repeated_lines_count_against_lines(spark):
    # Made-up texts: every other line is the same in one, none in the other.
    texts = [(i, "\n \n".join(f"read the full list {'here' if i else n}\nfirst{n} second{n} third{n} fourth{n}" for n in range(6)))
             for i in (0, 1)]
    assert [r["doc_id"] for r in quality.good_documents(spark.createDataFrame(texts, "doc_id int, text string")).collect()] == [0]


def test_texts_need_letters_of_any_script(spark):
    # Made-up texts: prices, and words in Devanagari with vowel signs.
    texts = [(1, " ".join(f"{i}.99" for i in range(100, 140))), (2, " ".join(f"\u0939\u093f\u0928\u094d\u0926\u0940{i}" for i in range(40)))]
    assert [r["id"] for r in quality.good_documents(spark.createDataFrame(texts, "id int, text string")).collect()] == [2]


def test_dialogue_from_each_side(spark):
    # A made-up dialogue of three speakers, one row repeated, one without a text.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?")]
    rows = {r["speaker"]: r for r in chat.perspectives(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert set(rows) == {"ann", "bob"}
    assert [(m["role"], m["name"]) for m in rows["bob"]["messages"]] == [
        ("system", None), ("user", "ann"), ("assistant", None), ("user", None)]
    assert [rows["ann"]["rendered"][s["start"]:s["stop"]] for s in rows["ann"]["spans"]] == ["Hi<|end|>\n"]


def test_only_very_long_dialogues_are_cut(spark):
    # A made-up dialogue; cat speaks only once.
    turns = [(1, 250, "system", "Be kind.")] + [(1, 251 + i, "cat" if i == 1 else ("ann", "bob")[i % 2], f"né {i}") for i in range(40)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    assert sorted((r["speaker"], r["part"], len(r["messages"])) for r in chat.perspectives(table).collect()) == [
        ("ann", 0, 41), ("bob", 0, 41), ("cat", 0, 41)]
    rows = chat.perspectives(table, part_bytes=300, turns_before=2).collect()
    parts = {r["part"] for r in rows}
    assert parts == set(range(len(parts))) and len(parts) > 2 and len(rows) == 3 * len(parts)
    for r in rows:
        said = [m["text"] + "<|end|>\n" for m in r["messages"] if m["trained"]]
        assert [r["rendered"][s["start"]:s["stop"]] for s in r["spans"]] == said
        assert r["messages"][0]["role"] == "system" and (r["part"] == 0 or not any(m["trained"] for m in r["messages"][:3]))
    learnt = sorted(m["turn"] for r in rows for m in r["messages"] if m["trained"])
    assert learnt == list(range(251, 291))


def test_a_long_dialogue_is_many_tasks_work(spark):
    # Made-up turns: 20,000 of one dialogue without an id, half of them with the same number, beside 50 short dialogues.
    table = spark.range(20_000).selectExpr(
        "if(id < 50, id, null) as conv_id", "if(id % 2 = 0, 7, id) as turn", "concat('s', id % 20) as role", "concat('text ', id) as text")
    rows = chat.perspectives(table.union(table), part_bytes=50_000).cache()
    long = rows.where("conv_id is null")
    parts = long.groupBy("part").agg(F.count("*").alias("views"), F.max(F.size("messages")).alias("turns")).collect()
    assert len(parts) > 10 and all(r["views"] == 20 and r["turns"] < 3000 for r in parts)
    learnt = long.select(F.explode("messages").alias("m")).where("m.trained").select("m.text")
    assert learnt.count() == 19_950 == learnt.distinct().count() and rows.where("conv_id is not null").count() == 50
    assert rows.select(F.explode("spans").alias("s"), "rendered").where(
        "substring(rendered, s.start + 1, 5) <> 'text ' or substring(rendered, s.stop - 7, 8) <> '<|end|>\\n'").isEmpty()


def test_shards_keep_their_limit_even_for_one_key(spark, none):
    table = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "10 as size")
    rows = sharding.shard_of(table, "doc_id", "size", 1000)
    assert rows.count() == 3000 and rows.groupBy("shard").agg(F.sum("size").alias("s")).where("s > 1000").count() == 0
    assert sharding.shard_of(none.selectExpr("doc_id", "1 as size"), "doc_id", "size", 10).count() == 0


def test_documents_are_written_in_their_shards(spark, sf):
    rows = sharding.document_shards(spark, sf, 100_000)
    files = rows.inputFiles()
    assert files and all("/shard=" in file for file in files)
    texts, found = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(*files)
    assert found.count() == texts.count() and texts.select("doc_id", "text").exceptAll(found.select("doc_id", "text")).isEmpty()
    sizes = rows.groupBy("shard", "shard_bytes", "shard_rows").agg(F.sum("n_bytes"), F.count("*")).collect()
    assert len(sizes) > 1 and all(r[1] == r[3] and r[2] == r[4] and (r[1] <= 100_000 or r[2] == 1) for r in sizes)
    assert {r["shard"] for r in sizes} == {file.split("/shard=")[1].split("/")[0] for file in files}


def test_language_and_toxicity_on_missing_texts(spark, docs, none):
    found = language.with_language(docs, {"en": "the plain word text with inside " * 9, "fr": "né à la les des une " * 9})
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()][2:5] == ["und"] * 3
    assert language.with_language(none, language.samples(none)).count() == 0
    # Made-up labels: insults are toxic.
    rows = [(i, "you are a horrid zorgle" if i % 2 else "you are a lovely friend", i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    left = toxicity.without_toxic(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert {r["text"] for r in left.collect()} == {"you are a lovely friend"}
    nothing = none.selectExpr("doc_id", "1 as toxic")
    assert toxicity.without_toxic(docs, nothing).count() == len(ROWS)


def test_embeddings_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(60, 16)), 10, axis=0) + rng.normal(size=(600, 16)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [])]
    found = {r["vec_id"]: r["n_links"] for r in embeddings.linked_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(found[i] <= truth[i] for i in range(600)) and sum(found.values()) >= 0.95 * truth.sum()
    assert all(found[i] == 0 for i in range(600, 604))


def test_every_copy_of_a_vector_is_linked(spark):
    rng = np.random.default_rng(7)
    points = np.r_[np.repeat(rng.normal(size=(1, 16)), 3000, axis=0), rng.normal(size=(1000, 16))]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = embeddings.linked_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(points)], "vec_id bigint, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in rows} == dict(enumerate(truth.tolist()))
    assert {r["component_id"] for r in rows if r["vec_id"] < 3000} == {0}


def test_links_between_blocks_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(9)
    # Different vectors, but too alike for single precision.
    points = np.r_[rng.normal(size=(1, 16)) + rng.normal(size=(1000, 16)) * 1e-12, rng.normal(size=(500, 16))]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows = embeddings.linked_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(points)], "vec_id bigint, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in rows} == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))
