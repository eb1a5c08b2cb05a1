"""Which tokens of two tokenizers stand for the same text, counted over a corpus with document bitmaps."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from vidstack.llm.merges import byte_letters, digits, tokenizer_path
from vidstack.llm.tables import column, read, written

# Remembered chunks per Python worker (some 300 bytes each); beyond it the memory starts anew.
REMEMBERED = 400_000
# A block of documents ends at so many chunks or documents; documents have 16-bit numbers in it.
CHUNKS_TOGETHER = 2_000_000
DOCUMENTS_TOGETHER = 1 << 16
TEXTS_AT_ONCE = 500
# Beyond so many links, a group's equal tokens are counted first.
LARGE_GROUP = 4096
# Both tokenizers end a token wherever a blank or line end follows a character that isn't white space.
CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# Elsewhere other white space stands before blanks or line ends, and they stay together.
MIXED_SPACE, MIXED_CHUNK = regex.compile(r"[^\S \n][ \n]"), regex.compile(r"[\s\S](?:[^ \n]+|(?<=\s)[ \n])*+")
BLANK = "▁"

PLACE = "block bigint, place int"
DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
POSTING = "pair bigint, documents bigint, links bigint, places binary, planes binary"


def pairs_of(left: np.ndarray, right: np.ndarray, left_group: np.ndarray, right_group: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every link ``left << 32 | right`` between tokens of the same group, the group, and how often it occurs.

    Tokens come group by group.  In a group of very many tokens, equal ones are
    counted before they are paired, so that none grows with its square.
    """
    sizes, others = np.bincount(left_group), np.bincount(right_group)
    large = np.flatnonzero(sizes * others > LARGE_GROUP)
    partners = others[left_group]
    partners[np.isin(left_group, large)] = 0
    of = np.repeat(np.arange(len(left)), partners)
    group = left_group[of]
    at = np.arange(len(of)) - np.repeat(np.cumsum(partners) - partners, partners) + (np.cumsum(others) - others)[group]
    links, times = [left[of] << 32 | right[at]], [np.ones(len(of), np.int64)]
    groups = [group]
    for name in large.tolist():
        one, many = np.unique(left[left_group == name], return_counts=True)
        other, more = np.unique(right[right_group == name], return_counts=True)
        links.append((one[:, None] << 32 | other).ravel())
        times.append((many[:, None] * more).ravel())
        groups.append(np.full(len(links[-1]), name))
    return np.concatenate(links), np.concatenate(groups), np.concatenate(times)


class Aligner:
    """Aligns texts by a byte-level vocabulary with the same texts by a sentence-piece model.

    No token of either spans two chunks of a text, so what a chunk's alignment
    gives is remembered: its groups as text, its numbers of tokens, groups and
    links, and its linked pairs with how often each occurs.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.left = Tokenizer.from_file(byte_path)
        self.left.encode_special_tokens = True
        self.left.no_padding()
        self.left.no_truncation()
        self.right = SentencePieceProcessor(model_file=piece_path)
        to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.left_text = [b""] * self.left.get_vocab_size()
        for token, at in self.left.get_vocab(with_added_tokens=False).items():
            self.left_text[at] = bytes(to_byte.get(letter, 0) for letter in token)
        self.right_text = [bytes([int(piece[3:-1], 16)]) if self.right.is_byte(at) else piece.replace(BLANK, " ").encode()
                           for at in range(self.right.get_piece_size()) for piece in [self.right.id_to_piece(at)]]
        # The piece model adds a blank to every text but the empty one.
        self.blank = [self.right.piece_to_id(BLANK)]
        self.left_bytes, self.right_bytes = (np.array([len(token) for token in side]) for side in (self.left_text, self.right_text))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.written: list[bytes] = []
        self.numbers, self.pairs, self.times, self.ends = array("q"), array("q"), array("q"), array("q", [0])

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks together.

        Every chunk begins with the blank that the piece model adds by itself,
        or with a line end, whose added blank is a token of its own.  The blank
        that ends a text is a chunk by itself.
        """
        left = [found.ids for found in self.left.encode_batch(chunks, add_special_tokens=False)]
        right = [ids[text[0] != " ":] or self.blank for text, ids in zip(
            chunks, self.right.encode([text.removeprefix(" ") for text in chunks], num_threads=1))]
        raw = list(map(str.encode, chunks))
        sound = np.ones(len(chunks), bool)
        for side, texts in ((left, self.left_text), (right, self.right_text)):
            if b"".join(map(texts.__getitem__, chain.from_iterable(side))) != b"".join(raw):
                sound &= [b"".join(map(texts.__getitem__, ids)) == text for ids, text in zip(side, raw)]
        if not sound.all():
            left, right = ([ids if good else [] for ids, good in zip(side, sound)] for side in (left, right))
        sizes = [np.fromiter(map(len, side), np.int64, len(chunks)) for side in (left, right)]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, size.sum()) for side, size in zip((left, right), sizes)]
        ends = [np.cumsum(lengths[of]) for of, lengths in zip(ids, (self.left_bytes, self.right_bytes))]
        cuts = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        group = [np.searchsorted(cuts, end) for end in ends]
        last = [np.isin(end, cuts) for end in ends]
        owner = np.repeat(np.arange(len(chunks)), sizes[0])[last[0]]

        pairs, at, times = pairs_of(*ids, *group)
        order = np.argsort(owner[at], kind="stable")
        self.pairs.frombytes(pairs[order].tobytes())
        self.times.frombytes(times[order].tobytes())
        links = np.bincount(owner[at], minlength=len(chunks))
        self.ends.frombytes((self.ends[-1] + np.cumsum(links)).tobytes())
        self.numbers.frombytes(np.c_[sizes[0], sizes[1], np.bincount(owner, minlength=len(chunks)), np.bincount(
            owner[at], times, len(chunks)).astype(np.int64)].tobytes())

        order = np.argsort(np.r_[2 * group[0], 2 * group[1] + 1], kind="stable")
        after = np.r_[np.where(last[0], ord("|"), ord(",")), np.where(last[1], ord(";"), ord(","))].astype(np.uint8)
        text, stops = digits(np.concatenate(ids)[order], after[order])
        stops = np.r_[0, stops][np.cumsum(sizes[0] + sizes[1])].tolist()
        self.known.update(zip(chunks, range(len(self.written), len(self.written) + len(chunks))))
        self.written += map(text.__getitem__, map(slice, [0, *stops], stops))

    def find(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's chunks, after the blank that both sides begin with."""
        cut = [(MIXED_CHUNK if MIXED_SPACE.search(text) else CHUNK).findall(" " + text) if text else [] for text in texts]
        unseen = set(chain.from_iterable(cut)).difference(self.known)
        if unseen:
            self.learn(list(unseen))
        return [list(map(self.known.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def containers(pair: np.ndarray, place: np.ndarray, times: np.ndarray, documents: int) -> dict[str, pa.Array]:
    """One posting for each pair, from triples sorted by pair and place.

    ``places`` is the set of documents: 16-bit numbers, or a bitmap where that
    is shorter.  ``planes`` are bitmaps over these documents, one for each
    binary digit of how often the pair occurs; none if it always occurs once.
    """
    starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    ends = np.r_[starts[1:], len(pair)]
    most = np.maximum.reduceat(times, starts)
    short = place.astype("<u2")
    places, planes = [], []
    for start, end, top in zip(starts.tolist(), ends.tolist(), most.tolist()):
        if 2 * (end - start) > (documents + 7) // 8:
            bits = np.zeros(documents, bool)
            bits[place[start:end]] = True
            places.append(np.packbits(bits).tobytes())
        else:
            places.append(short[start:end].tobytes())
        planes.append(b"" if top == 1 else b"".join(
            [np.packbits(times[start:end] >> digit & 1).tobytes() for digit in range(top.bit_length())]))
    return {"pair": pa.array(pair[starts]), "documents": pa.array(ends - starts), "links": pa.array(
        np.add.reduceat(times, starts)), "places": pa.array(places, pa.binary()), "planes": pa.array(planes, pa.binary())}


def unpacked(documents: int, places: bytes, planes: bytes) -> tuple[np.ndarray, np.ndarray | int]:
    """The documents of a posting and how often each holds the pair."""
    if len(places) < 2 * documents:
        at = np.flatnonzero(np.unpackbits(np.frombuffer(places, np.uint8)))
    else:
        at = np.frombuffer(places, "<u2")
    if not planes:
        return at, 1
    digits = np.unpackbits(np.frombuffer(planes, np.uint8).reshape(-1, (documents + 7) // 8), axis=1, count=documents)
    return at, (digits.astype(np.int64) << np.arange(len(digits))[:, None]).sum(axis=0)


class Block:
    """Documents that are aligned together, each by the numbers of its chunks."""

    def __init__(self, ids: list[pa.Array], chunks: list[list[int]]):
        self.ids, self.chunks = ids, chunks

    def columns(self, known: Aligner) -> Iterator[dict[str, pa.Array]]:
        """A row for each document, then one for each pair that is linked in any of them."""
        sizes = np.array([len(chunks) for chunks in self.chunks])
        ends = np.r_[0, np.cumsum(sizes)]
        at = np.fromiter(chain.from_iterable(self.chunks), np.int64, ends[-1])
        numbers = np.array(known.numbers, np.int64).reshape(-1, 4)
        unsound = np.r_[0, np.cumsum(numbers[at, 2] == 0)]
        sound = (unsound[ends[1:]] == unsound[ends[:-1]]) & (sizes > 0)
        sums = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(numbers[at], axis=0)])
        sums = np.where(sound[:, None], sums[ends[1:]] - sums[ends[:-1]], 0)
        digests = [hashlib.sha256(b"".join(map(known.written.__getitem__, chunks))[:-1]).hexdigest() if good else ""
                   for chunks, good in zip(self.chunks, sound.tolist())]
        yield {"id": pa.chunked_array(self.ids).combine_chunks(), "place": pa.array(np.arange(len(sizes)), pa.int32()),
               **{name: pa.array(sums[:, i]) for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
               "groups_sha256": pa.array(digests)}
        if sound.any():
            yield self.postings(known, at[np.repeat(sound, sizes)], np.repeat(np.arange(len(sizes)), np.where(sound, sizes, 0)))

    def postings(self, known: Aligner, at: np.ndarray, place: np.ndarray) -> dict[str, pa.Array]:
        different, repeats = np.unique(place * len(known.written) + at, return_counts=True)
        place, at = np.divmod(different, len(known.written))
        ends, pairs, times = (np.array(values, np.int64) for values in (known.ends, known.pairs, known.times))
        sizes = ends[at + 1] - ends[at]
        of = np.repeat(np.arange(len(at)), sizes)
        link = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + ends[at][of]
        names, codes = np.unique(pairs, return_inverse=True)
        keys = codes[link] * DOCUMENTS_TOGETHER + place[of]
        order = np.argsort(keys)
        keys, counts = keys[order], (times[link] * repeats[of])[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        code, place = np.divmod(keys[starts], DOCUMENTS_TOGETHER)
        return containers(names[code], place, np.add.reduceat(counts, starts), len(self.chunks))


def alignments(df: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id",
               text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """What each text's alignment gives, and the postings of all linked pairs, from one pass over the texts.

    The first table has the id as ``id`` and the columns of ``DOCUMENT``, the
    second those of ``POSTING``; both name the ``block`` of documents that a row
    belongs to, in which every document has a ``place``.
    """
    texts = df.select(column(df, id_column).alias("id"), column(df, text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {PLACE}, {DOCUMENT}, {POSTING}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, block, held, kinds = aligner(byte_path, piece_path), 0, Block([], []), 0, {}

        def ended() -> Iterator[pa.RecordBatch]:
            name = TaskContext.get().partitionId() << 33 | number
            for found in block.columns(known):
                rows = len(next(iter(found.values())))
                found["block"] = pa.array(np.full(rows, name))
                yield pa.RecordBatch.from_arrays(
                    [found.get(name, pa.nulls(rows, kind)) for name, kind in kinds.items()], list(kinds))

        for batch in batches:
            kinds = kinds or {"id": batch.schema.field("id").type, "block": pa.int64(), "place": pa.int32(), **dict.fromkeys(
                ("n_a", "n_b", "n_groups", "n_links"), pa.int64()), "groups_sha256": pa.string(), **dict.fromkeys(
                ("pair", "documents", "links"), pa.int64()), "places": pa.binary(), "planes": pa.binary()}
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                if not block.chunks and len(known.known) > REMEMBERED:
                    known.forget()
                block.ids.append(part["id"])
                block.chunks += (chunks := known.find(part["text"].to_pylist()))
                held += sum(map(len, chunks))
                if held > CHUNKS_TOGETHER or len(block.chunks) > DOCUMENTS_TOGETHER - TEXTS_AT_ONCE:
                    yield from ended()
                    number, block, held = number + 1, Block([], []), 0
        if block.chunks:
            yield from ended()

    found = written(texts.mapInArrow(align, schema), "alignments")
    return (found.where(F.col("pair").isNull()).select("id", *(name.split()[0] for name in f"{PLACE}, {DOCUMENT}".split(", "))),
            found.where(F.col("pair").isNotNull()).select("block", *(name.split()[0] for name in POSTING.split(", "))))


def pair_counts(postings: DataFrame) -> DataFrame:
    """Every linked pair ``pair`` with its ``documents`` and ``links`` corpus-wide, and ``best``: whether no other
    token is linked with its first one in more documents."""
    counts = postings.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    first = F.shiftrightunsigned("pair", 32).cast("int").alias("first")
    # One row for each token of the first vocabulary.
    most = F.broadcast(counts.groupBy(first).agg(F.max("documents").alias("most")))
    return counts.withColumn("first", first).join(most, "first").select(
        "pair", "documents", "links", (F.col("documents") == F.col("most")).alias("best"))


def scored(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` of every document by ``block`` and ``place``: each posting hands its pair's count
    to its documents, block by block."""
    totals = counts.select("pair", F.col("documents").alias("total"), F.col("best").cast("bigint").alias("best"))

    def hand_out(table: pa.Table) -> pa.Table:
        best, total = np.zeros(DOCUMENTS_TOGETHER, np.int64), np.zeros(DOCUMENTS_TOGETHER, np.int64)
        for size, places, planes, count, is_best in zip(*(table[name].to_pylist() for name in (
                "documents", "places", "planes", "total", "best"))):
            at, times = unpacked(size, places, planes)
            total[at] += times * count
            if is_best:
                best[at] += times
        at = np.flatnonzero(total)
        return pa.table({"block": np.full(len(at), table["block"][0].as_py()), "place": pa.array(at, pa.int32()),
                         "n_best": best[at], "count_sum": total[at]})

    return postings.join(totals, "pair").groupBy("block").applyInArrow(
        hand_out, f"{PLACE}, n_best bigint, count_sum bigint")


def with_alignment(df: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """How the tokens of two vocabularies stand for each text, and how usual their links are in all texts.

    Both see the text after a blank.  A group ends wherever tokens of both end;
    the tokens of a group are linked.  Returns the id column and ``n_a``,
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2``), ``n_best`` (links with a token that no other beats for
    the first one) and ``count_sum`` (over links: the documents that have the
    same link); one row for each row of ``df``, whose other columns don't
    matter.  NULL and empty texts, and those that a vocabulary can't give back
    byte for byte, have zeros and an empty digest.
    """
    documents, postings = alignments(df, byte_path, piece_path, id_column, text_column)
    found = documents.join(scored(postings, pair_counts(postings)), ["block", "place"], "left")
    return found.select(F.col("id").alias(id_column), *(name.split()[0] for name in DOCUMENT.split(", ")), *(
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_best", "count_sum")))


def token_links(df: DataFrame, byte_path: str, piece_path: str, text_column: str = "text") -> DataFrame:
    """The linked tokens of two vocabularies: ``a``, ``b``, ``documents``, ``links`` and ``best``, a row for each pair."""
    counts = pair_counts(alignments(df, byte_path, piece_path, text_column, text_column)[1])
    return counts.select(F.shiftrightunsigned("pair", 32).cast("int").alias("a"), F.col("pair").cast("int").alias("b"),
                         "documents", "links", "best")


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's byte-level tokens aligned with its sentence pieces."""
    return with_alignment(read(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers),
                          tokenizer_path("piece_bpe_32k.model", tokenizers))
