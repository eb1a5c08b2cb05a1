"""Reading the input tables and cutting lineage with written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.session import scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read again.

    A lost executor then costs a re-read, never a recomputation of the
    stages before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, which may hold dots or blanks."""
    return df["`" + name.replace("`", "``") + "`"]


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id written as text; never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def about(df: DataFrame, rows: int, key: Column, total: int) -> DataFrame:
    """All of ``df`` if ``total``, its number of rows, is at most ``rows``; else about ``rows`` of it by a hash of ``key``."""
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
