"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.tables import column, free_name, read, written
from vidstack.session import scratch_path

BITS = 62
# The directory is refined by this many bits at a time.
STEP = 16


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """The shards of ``rows``, which has ``bits`` and ``bytes``: ``depth``, the ``prefix`` of so many bits, ``bytes``, ``rows``."""
    depth, levels = 0, []
    while True:
        # Sizes of all buckets at each of the next depths, from one pass over the rows still open.
        last = min(depth + STEP, BITS)
        cells = written(rows.groupBy(F.shiftright("bits", BITS - last).alias("cell"))
                        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")), "cells")
        above = F.explode(F.array(*(F.struct(F.lit(at).alias("depth"), F.shiftright("cell", last - at).alias("prefix"))
                                    for at in range(depth, last + 1))))
        buckets = (cells.select("bytes", "rows", above.alias("at"))
                   .groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
                   .select("at.*", "bytes", "rows"))
        fits = buckets.where((F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == BITS))
        # The shallowest fitting bucket above each cell is its shard.
        shards = written(cells.select("cell", above.alias("at")).select("cell", "at.*")
                         .join(fits, ["depth", "prefix"]).groupBy("cell")
                         .agg(F.min(F.struct("depth", "prefix", "bytes", "rows")).alias("shard")), "shards")
        levels.append(shards.select("shard.*").distinct())
        if last == BITS or shards.count() == cells.count():
            return written(reduce(DataFrame.unionByName, levels), "directory")
        left = cells.join(shards, "cell", "left_anti").select("cell")
        rows = written(rows.join(left, F.shiftright("bits", BITS - last) == F.col("cell"), "left_semi").select("bits", "bytes"), "open")
        depth = last


def placed(df: DataFrame, bits: Column, shards: DataFrame, before: str, names: list[str]) -> DataFrame:
    """``df`` with the name, bytes and rows of each row's shard.

    Shards have few different depths, and are looked up for each of them.  There
    is one row for each shard, so ``df`` is moved only if these are very many.
    """
    joined, found = df, []
    for depth in sorted(row[0] for row in shards.select("depth").distinct().collect()):
        at = free_name(df, f"shard_{depth}")
        here = shards.where(F.col("depth") == depth).select(F.col("prefix").alias(f"{at}_prefix"), F.struct("*").alias(at))
        joined = joined.join(here, F.shiftright(bits, BITS - depth) == F.col(f"{at}_prefix"), "left")
        found.append(F.col(at))
    shard = F.coalesce(*found) if found else F.lit(None).cast("struct<depth: int, prefix: bigint, bytes: bigint, rows: bigint>")
    prefix = F.when(shard["depth"] == 0, "all").otherwise(F.lpad(F.bin(shard["prefix"]), shard["depth"], F.lit("0")))
    return joined.select(*(column(df, name) for name in df.columns), F.concat(F.lit(before), prefix).alias(names[0]),
                         shard["bytes"].alias(names[1]), shard["rows"].alias(names[2]))


def shard_of(df: DataFrame, id_column: str, size_column: str, limit: int) -> DataFrame:
    """``df`` with the shard of each row: ``shard`` (its hash prefix as text), ``shard_bytes`` and ``shard_rows``.

    The directory starts as one bucket.  Only buckets over ``limit`` bytes split
    on the next bit of the id's hash, until every shard fits.  Rows with equal
    ids stay together as long as they fit in one shard; then they are numbered,
    and the numbers' hash splits them into shards of their own, so one very
    common id is spread too.  The sole exceptions are rows that are too large by
    themselves, each alone in its shard.  NULL sizes count as 0 bytes and NULL
    ids are an id like any other.  Empty shards don't appear.  The new names are
    lengthened by underscores where ``df`` has them already.

    Shards are found from ids and sizes alone; other columns are read once, at the end.
    """
    names = [free_name(df, name) for name in ("shard", "shard_bytes", "shard_rows")]
    size = F.coalesce(column(df, size_column), F.lit(0)).cast("bigint")
    bits = F.shiftrightunsigned(F.xxhash64(column(df, id_column)), 64 - BITS)
    shards = directory(written(df.select(bits.alias("bits"), size.alias("bytes")), "sizes"), limit)
    # Ids that are too common: fewer than the shards, as each fills one.
    common = written(shards.where((F.col("depth") == BITS) & (F.col("bytes") > limit) & (F.col("rows") > 1))
                     .select(F.col("prefix").alias(free_name(df, "common"))), "common")
    if common.isEmpty():
        return placed(df, bits, shards, "", names)
    common_id = bits == common[common.columns[0]]
    row = free_name(df, "row_number")
    numbered = written(df.join(common, common_id, "left_semi").withColumn(row, F.monotonically_increasing_id()), "common-rows")
    number = F.shiftrightunsigned(F.xxhash64(column(numbered, id_column), column(numbered, row)), 64 - BITS)
    sizes = numbered.select(number.alias("bits"), F.coalesce(column(numbered, size_column), F.lit(0)).cast("bigint").alias("bytes"))
    apart = placed(numbered, number, directory(sizes, limit), "common-", names).drop(row)
    return placed(df.join(common, common_id, "left_anti"), bits, shards, "", names).unionByName(apart)


def write_shards(df: DataFrame, path: str) -> None:
    """One folder for each value of ``shard``, its rows gathered by one task; ``path`` must not exist."""
    df.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, limit: int = 64 << 20) -> DataFrame:
    """All documents written in shards of at most ``limit`` bytes of text, and what each shard then holds.

    The shards are in a new folder under the shared checkpoint folder; the
    result's ``inputFiles()`` names their files.
    """
    documents = read(spark, root, "documents")
    dealt = (shard_of(documents.withColumn("n_bytes", F.octet_length("text")), "doc_id", "n_bytes", limit)
             .select(*documents.columns, "shard"))
    path = scratch_path(spark, "shards")
    write_shards(dealt, path)
    # With a schema, shard names keep their leading zeros.
    there = spark.read.schema(dealt.schema).parquet(path).select("doc_id", F.octet_length("text").alias("n_bytes"), "shard")
    totals = there.groupBy("shard").agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("shard_bytes"),
                                        F.count("*").alias("shard_rows"))
    return there.join(totals, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")
