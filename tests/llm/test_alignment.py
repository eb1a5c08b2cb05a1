"""Cross-tokenizer alignment against a plain version that links every token with every other one of its group."""

import hashlib
from bisect import bisect_left
from collections import Counter

import numpy as np

from vidstack.llm import alignment
from vidstack.llm.merges import byte_letters, tokenizer_path

# Made-up texts: repeated words, unusual white space, many equal letters, special tokens and signs of other scripts.
TEXTS = ["The cat sat on the mat, the cat!", "The cat sat on the mat, the cat!", None, "", " ", "\n\n", "a \t b\t  c　 d  ",
         "x" * 5000 + "y" * 300, "<|endoftext|> né à Köln \U0001f642\U0001f642 你好", "a▁b", "1234567 3.14\r\n  end\n",
         " ".join(f"word{i % 97} zorgle{i % 13}-{i}" for i in range(3000))]


def plain(texts):
    """For each text its group text, its numbers and its links."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model"))
    left.encode_special_tokens = True
    to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = []
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_text = [bytes(to_byte[x] for x in left.id_to_token(i)) for i in a]
        b_text = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                  else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_text) == b"".join(b_text) == (" " + text).encode():
            found.append(("", 0, 0, 0, Counter()))
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_text, b_text)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for token, end in zip((a, b)[side], ends[side]):
                groups[bisect_left(cuts, end)][side].append(token)
        found.append((";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups), len(a), len(b),
                      len(groups), Counter((i, j) for x, y in groups for i in x for j in y)))
    return found


def expected(texts):
    found = plain(texts)
    counts = Counter(pair for *_, links in found for pair in links)
    most = {}
    for (a, _), count in counts.items():
        most[a] = max(count, most.get(a, 0))
    return [(n_a, n_b, n_groups, links.total(), hashlib.sha256(text.encode()).hexdigest() if text else "",
             sum(n for pair, n in links.items() if counts[pair] == most[pair[0]]),
             sum(n * counts[pair] for pair, n in links.items())) for text, n_a, n_b, n_groups, links in found]


def test_alignment_equals_a_plain_version(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id int, text string, block string").repartition(2)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    found = alignment.with_alignment(table, *paths).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == expected(TEXTS)
    assert alignment.with_alignment(table.limit(0), *paths).count() == 0


def test_a_blank_at_the_end_of_a_text_is_aligned(spark):
    texts = ["The cat sat. ", "one\n ", "two  ", "The cat sat.", "\u3000 "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = alignment.with_alignment(table, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    rows = [tuple(row)[1:] for row in found.orderBy("doc_id").collect()]
    assert rows == expected(texts) and all(row[0] for row in rows)


def test_documents_in_several_blocks(spark, sf):
    texts = spark.read.parquet(f"{sf}/documents.parquet").orderBy("doc_id").limit(150).select("doc_id", "text").collect()
    table = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(7)
    found = alignment.with_alignment(table, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert [tuple(row)[1:] for row in found.orderBy("doc_id").collect()] == expected([row["text"] for row in texts])


def test_postings_give_their_documents_back():
    rng = np.random.default_rng(1)
    pair = np.repeat([3, 5, 9], [900, 2, 40])
    place = np.concatenate([np.sort(rng.choice(1000, n, replace=False)) for n in (900, 2, 40)])
    times = np.where(pair == 5, 1, rng.integers(1, 70_000, len(pair)))
    found = alignment.containers(pair, place, times, 1000)
    for name, size, places, planes in zip(*(found[key].to_pylist() for key in ("pair", "documents", "places", "planes"))):
        at, count = alignment.unpacked(size, places, planes)
        assert at.tolist() == place[pair == name].tolist()
        assert np.broadcast_to(count, len(at)).tolist() == times[pair == name].tolist()


def test_links_of_a_large_group_are_counted():
    rng = np.random.default_rng(2)
    left, right = rng.integers(0, 9, 300), rng.integers(0, 9, 200)
    groups = np.repeat([0, 1], [297, 3]), np.repeat([0, 1], [195, 5])
    links, group, times = alignment.pairs_of(left, right, *groups)
    found = Counter()
    for key, times in zip(zip(group.tolist(), links.tolist()), times.tolist()):
        found[key] += times
    assert len(links) < 200 and found == Counter((int(g), int(a) << 32 | int(b)) for g, a in zip(groups[0], left)
                                                 for h, b in zip(groups[1], right) if g == h)
