"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.components import components
from vidstack.llm.tables import column, free_name, read, written

BITS = 64
# Shingles hashed and counted at a time: 64 counters a shingle, so a few MB however long the text is.
SHINGLE_BLOCK = 32_768


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    if more than half of the shingles' XXH64 values have it.  Repeated shingles
    count again; a text with fewer words than a shingle is one shingle; one
    without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    total = len(words) - words_per_shingle + 1
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        block = words[start:start + SHINGLE_BLOCK + words_per_shingle - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(words_per_shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(text: Column, words_per_shingle: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column as a (signed) bigint."""

    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words_per_shingle, seed) for t in texts], np.uint64)
                            .view(np.int64))

    return of(text)


def rotated(bits: Column, by: int) -> Column:
    return bits if by == 0 else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, BITS - by))


def close_pairs(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints (column ``bits``) at ``max_distance`` bits or fewer.

    The 64 bits are a ring of ``max_distance + 1`` segments.  If two
    fingerprints differ in k bits or fewer, some segment starts a chain in which
    the first l segments together differ in at most k l / (k + 1) bits, for
    every l.  So the first segment is equal and the second differs in one bit at
    most, which leaves one of its halves equal too: segment and half are the
    join key.  The longer chains' budgets are then checked one after another,
    and the last of them is the whole Hamming distance.  A pair may be found
    from several segments and is then returned more than once.
    """
    if not 1 <= max_distance <= 7:
        raise ValueError("max_distance must be 1 to 7")
    ring = max_distance + 1
    ends = [BITS * (i // ring) + BITS * (i % ring) // ring for i in range(2 * ring + 1)]
    chains, budgets = [], []
    for first in range(ring):
        turned = rotated(F.col("bits"), ends[first])
        equal, second = ends[first + 1] - ends[first], ends[first + 2] - ends[first + 1]
        half = second // 2
        head = F.shiftrightunsigned(turned, BITS - equal)
        near = F.shiftrightunsigned(F.shiftleft(turned, equal), BITS - half)
        far = F.shiftrightunsigned(F.shiftleft(turned, equal + half), BITS - (second - half))
        chains += [F.struct(F.lit(2 * first + part).alias("chain"), head.alias("head"), rest.alias("rest"),
                            turned.alias("turned")) for part, rest in enumerate((near, far))]
        budgets.append([(ends[first + n] - ends[first], max_distance * n // ring) for n in range(2, ring + 1)])
    keyed = distinct.select("bits", F.explode(F.array(*chains)).alias("at")).select("bits", "at.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    differ = F.col("l.turned").bitwiseXOR(F.col("r.turned"))
    within = F.lit(False)
    for first, checks in enumerate(budgets):
        here = F.col("l.chain").isin(2 * first, 2 * first + 1)
        for width, budget in checks:
            here &= F.bit_count(F.shiftrightunsigned(differ, BITS - width)) <= budget
        within |= here
    same = [F.col(f"l.{name}") == F.col(f"r.{name}") for name in ("chain", "head", "rest")]
    return (left.join(right, [*same, F.col("l.bits") < F.col("r.bits"), within])
            .select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b")))


def grouped(df: DataFrame, bits_column: str, id_column: str = "doc_id", max_distance: int = 3) -> DataFrame:
    """``df``, which holds fingerprints as bigints, with each row's group of near-duplicates.

    Adds ``component_id`` (the smallest id reachable over links of
    ``max_distance`` bits or fewer, the row's own included) and ``kept`` (true
    for one row of each group: one with that id), each name lengthened by
    underscores where ``df`` has it already.  Rows with equal fingerprints share
    a group without being paired.  Repeated rows are all returned, one of them
    kept.  NULL ids come last: a group that has no other gets NULL.  An empty
    table gives an empty one.
    """
    group, kept, row = (free_name(df, name) for name in ("component_id", "kept", "row_number"))
    rows = written(df.withColumn(row, F.monotonically_increasing_id()), "fingerprints")
    bits = column(rows, bits_column)
    # Only ids and numbers below; the other columns join at the end.
    order = F.struct(column(rows, id_column).isNull().alias("none"), column(rows, id_column).alias("id"),
                     column(rows, row).alias("row"))
    firsts = written(rows.groupBy(bits.alias("bits")).agg(F.min(order).alias("first")), "firsts")
    linked = components(close_pairs(firsts.select("bits"), max_distance)).withColumnRenamed("node", "bits")
    best = firsts.join(linked, "bits").groupBy("root").agg(F.min("first").alias("best"))
    groups = written(firsts.join(linked.join(best, "root"), "bits", "left")
                     .select(F.col("bits").alias("of_bits"), F.coalesce("best", "first").alias("of_group")), "groups")
    return rows.join(groups, bits == groups["of_bits"]).select(
        *(column(rows, name) for name in df.columns), groups["of_group"]["id"].alias(group),
        (groups["of_group"]["row"] == column(rows, row)).alias(kept))


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``df`` without near-duplicates: one row of each group, with the group's smallest id.

    NULL and empty texts have fingerprint 0 and are grouped like any other.
    """
    bits = free_name(df, "fingerprint")
    found = grouped(df.withColumn(bits, fingerprints(column(df, text_column), words_per_shingle)),
                    bits, id_column, max_distance)
    return found.where(column(found, found.columns[-1])).select(*(column(found, name) for name in df.columns))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near-duplicates."""
    documents = read(spark, root, "documents")
    found = grouped(documents.select("doc_id", fingerprints(F.col("text")).alias("bits")), "bits")
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "kept")
