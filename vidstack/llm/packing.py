"""Packing tokenised documents into training sequences by best-two-fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from vidstack.llm.merges import tokenizer_path
from vidstack.llm.tables import column, free_name, read, written
from vidstack.llm.token_counts import tokenizer

# Pieces that are packed together: enough for tight fits, and about 20 MB of a task's memory.
PIECES_TOGETHER = 100_000


def token_pieces(df: DataFrame, path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The token ids of every document, cut only where they exceed ``capacity``.

    A document's ids are its text's, without begin and end tokens, and then
    ``end_id``; so a NULL or empty text is one piece of one id.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit numbers).
    """
    rows = df.select(column(df, id_column).alias("doc_id"), column(df, text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(path).encode, np.int32(end_id).tobytes()
        for batch in batches:
            source, pieces, starts, parts = [], [], [], []
            for row, ids in enumerate(encode(batch["text"].to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    source.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    parts.append(ids[start:start + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(source, pa.int32())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(part) // 4 for part in parts], pa.int64()),
                 pa.array(parts, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every piece; lengths are 1 to ``capacity``.

    A bin takes the longest piece that fits until none does.  While it has a
    gap left, its smallest piece then gives way to two unpacked ones that fill
    the gap with it more tightly, if there are such.  The lengths still unpacked
    are the bits of one number (and, mirrored, of another), so either search is
    a few operations on it.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    free = sum(1 << size for size in range(1, capacity + 1) if left[size])
    mirrored = sum(1 << capacity - size for size in range(1, capacity + 1) if left[size])
    bins: list[list[int]] = []

    def take(size: int) -> None:
        nonlocal free, mirrored
        left[size] -= 1
        if not left[size]:
            free ^= 1 << size
            mirrored ^= 1 << capacity - size

    def give_back(size: int) -> None:
        nonlocal free, mirrored
        left[size] += 1
        free |= 1 << size
        mirrored |= 1 << capacity - size

    def pair(room: int, over: int) -> tuple[int, int] | None:
        for total in range(room, over, -1):
            both = free & mirrored >> capacity - total
            if not total % 2 and left[total // 2] == 1:
                both &= ~(1 << total // 2)
            if both:
                longer = both.bit_length() - 1
                return longer, total - longer
        return None

    while free:
        inside, gap = [], capacity
        while size := (free & (2 << gap) - 1).bit_length() - 1 if free & (2 << gap) - 1 else 0:
            inside.append(size)
            take(size)
            gap -= size
        while gap and (two := pair(gap + inside[-1], inside[-1])):
            gap += inside[-1] - sum(two)
            give_back(inside.pop())
            for size in two:
                take(size)
            inside = sorted([*inside, *two], reverse=True)
        bins.append(inside)
    sizes = np.fromiter((size for inside in bins for size in inside), np.int64, len(lengths))
    counts = np.array([len(inside) for inside in bins], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    offsets = starts - np.repeat(starts[np.cumsum(counts) - counts], counts)
    # Places in order of length meet the pieces in order of length.
    places = np.argsort(sizes, kind="stable")
    of_bin, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    of_bin[order], offset[order] = np.repeat(np.arange(len(bins)), counts)[places], offsets[places]
    return of_bin, offset


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence that holds each and its place there.

    ``pieces`` has a column ``length`` of 1 to ``capacity``, and should have
    few and small columns besides.  Adds ``sequence_id`` and ``offset``; the
    pieces of a sequence follow one another without gaps from 0.  The rows are
    dealt evenly to tasks of bounded size, whatever they hold, so each packs the
    whole table's mix of lengths and no length or document can gather in one.
    The new names are lengthened by underscores where ``pieces`` has them already.
    """
    of, at = (free_name(pieces, name) for name in ("sequence_id", "offset"))
    pieces = written(pieces, "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_TOGETHER))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if held := [batch for batch in batches if len(batch)]:
            block = pd.concat(held, ignore_index=True)
            of_bin, offset = best_two_fit(block["length"].to_numpy(np.int64), capacity)
            yield block.assign(**{of: (TaskContext.get().partitionId() << 36) + of_bin, at: offset})

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return written(pieces.repartition(tasks).mapInPandas(place, f"{fields}, {of} bigint, {at} bigint"), "packed")


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its ``ids`` (binary), at most the capacity long.

    ``pieces`` are token pieces with their ids, ``placed`` the same after packing;
    (doc_id, piece) is a key of both.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
            .groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
                    .alias("ids")))


def pack_table(documents: DataFrame, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_path("word_bpe_49k.json", tokenizers), capacity)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_table(read(spark, root, "documents"))
