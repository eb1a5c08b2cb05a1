"""The jobs over whole tables, against plain versions, on tables with odd rows and on empty ones."""

import hashlib
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vidstack.llm import byte_pairs, chat, language, packing, quality, sharding, simhash
from vidstack.llm.merges import tokenizer_path


@pytest.fixture(scope="module")
def empty(spark, sf, tmp_path_factory):
    """A folder with the tables of ``sf``, without rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "conversations", "embeddings", "pages"):
        spark.read.parquet(f"{sf}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def texts_of(spark, root):
    return {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{root}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_equals_the_library(spark, odd, empty):
    from tokenizers import Tokenizer
    library, texts = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), texts_of(spark, odd)
    found = byte_pairs.document_round_trip(spark, odd)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert byte_pairs.document_round_trip(spark, empty).count() == 0


def test_packing_equals_the_library(spark, odd, empty):
    from tokenizers import Tokenizer
    library, texts = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), texts_of(spark, odd)
    expected = {}
    for name, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            expected[name, piece] = start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    rows = packing.packed_documents(spark, odd).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected and len(rows) == len(expected)
    assert packing.packed_documents(spark, empty).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    # Made-up rows: a third of them have one id, and the columns have the names that sharding uses itself.
    table = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "10 as bytes", "'a' as shard", "id as level",
                                         "id as hash_bits", "id as bits", "id as `shard_16`", "id as `a.b`")
    found = sharding.shard_of(table, "doc_id", "bytes", 1000)
    assert found.columns == [*table.columns, "shard_", "shard_bytes", "shard_rows"]
    assert found.select(*(f"`{name}`" for name in table.columns)).exceptAll(table).isEmpty() and found.count() == 3000
    sizes = found.groupBy("shard_", "shard_bytes", "shard_rows").agg(F.sum("bytes").alias("b"), F.count("*").alias("r")).collect()
    assert all(r["shard_bytes"] == r["b"] <= 1000 and r["shard_rows"] == r["r"] for r in sizes)
    assert len({r["shard_"] for r in sizes}) == len(sizes)


def test_added_columns_meet_others_of_their_name(spark):
    pieces = spark.range(20).selectExpr("id as doc_id", "100L as length", "'a' as offset", "'b' as sequence_id")
    assert packing.packed(pieces).columns == [*pieces.columns, "sequence_id_", "offset_"]
    texts = spark.createDataFrame([(1, "the word", "x")], "doc_id int, text string, predicted string")
    assert language.with_language(texts, {"en": "the word " * 50}).first()["predicted"] == "x"


def test_fingerprints_equal_a_plain_version(spark, odd, empty):
    import xxhash
    links = {}
    for name, text in texts_of(spark, odd).items():
        words = [word for word in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)) if word]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        links[name] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {name: name for name in links}
    changed = True
    names, bits = list(links), np.array(list(links.values()), np.uint64)
    near = [np.flatnonzero(np.bitwise_count(bits ^ bit) <= 3).tolist() for bit in bits]
    while changed:
        changed = False
        for name, others in zip(names, near):
            least = min(group[names[i]] for i in others)
            changed |= least < group[name]
            group[name] = min(least, group[name])
    rows = simhash.simhash_near_duplicates(spark, odd).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        name: (f"{links[name]:016x}", group[name]) for name in links}
    assert simhash.simhash_near_duplicates(spark, empty).count() == 0


def test_quality_counts_equal_a_plain_version(spark, odd, empty):
    expected = {}
    for name, text in texts_of(spark, odd).items():
        words = [word for word in re.split("[\x20\x09-\x0d]+", text) if word]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        expected[name] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                          len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rows = quality.document_quality(spark, odd).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                       "base_failed", "kept").collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == expected and not any(r["base_failed"] and r["kept"] for r in rows)
    assert quality.document_quality(spark, empty).count() == 0


def test_languages_of_held_out_documents(spark, sf, empty):
    known = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = language.document_languages(spark, sf).where("held_out and lang_pred <> 'und'").join(known, "doc_id").collect()
    assert rows and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    assert language.document_languages(spark, empty).count() == 0 and chat.chat_perspectives(spark, empty).count() == 0


def test_pipeline_stages(spark, sf, empty):
    texts = texts_of(spark, sf)
    rows = corpus_pipeline.run(spark, sf).collect()
    kept = {r["doc_id"] for r in rows}
    filled = Counter()
    for r in rows:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 2048 and 0.3 * len(texts) < len(kept) < len(texts)
    assert len({texts[name] for name in kept}) == len(kept)
    assert corpus_pipeline.run(spark, empty).count() == 0
