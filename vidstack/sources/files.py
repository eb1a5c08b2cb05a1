"""File and database sources and sinks: CSV exports and JDBC tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vidstack.sources.warehouse import side_table

PARTS = pa.schema([("value", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("before", pa.bool_()), ("after", pa.bool_())])

# Cell texts that pandas' CSV reader treats as missing by default; exports
# produced with pandas are read back with the same meaning.
PANDAS_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (``value``), without headers and empty lines, read by many tasks a file.

    Quoted fields may span lines, so a line tells its record only if one knows
    whether it starts inside quotes.  One pass counts the quotes of each block
    of a file; the sums before a block say how it starts.  A second pass joins
    the lines of each record.  Records that span blocks are put together from
    their parts at the end.  Quotes must stand in quoted fields only.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One row for each block, 128 MB by default.
    counts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).orderBy("file", "start").collect()
    inside: dict[tuple[str, int], bool] = {}
    file, total = None, 0
    for row in counts:
        total = 0 if row["file"] != file else total
        file = row["file"]
        inside[file, row["start"]] = total % 2 == 1
        total += row["quotes"]
    shared = spark.sparkContext.broadcast(inside)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records have no ``start``; the parts at a block's edges have, and say whether they go on before or after."""
        block, held, quoted, first, header = None, [], False, False, False

        def row(value: str, before: bool, after: bool) -> tuple:
            edge = before or after
            return value, block[0] if edge else None, block[1] if edge else None, before, after

        def ended() -> list[tuple]:
            # The rest of a header is left without a beginning, and goes.
            return [row("\n".join(held), first, True)] if held and not header else []

        for batch in batches:
            found = []
            odd = pc.equal(pc.bit_wise_and(pc.count_substring(batch["value"], '"'), 1), 1).to_pylist()
            for value, file, start, turns in zip(*(batch[name].to_pylist() for name in ("value", "file", "start")), odd):
                if (file, start) != block:
                    found += ended()
                    block, held = (file, start), []
                    quoted = first = shared.value[block]
                    header = start == 0
                quoted ^= turns
                if quoted or held or first:
                    held.append(value)
                    if quoted:
                        continue
                    value = "\n".join(held)
                if not header:
                    found.append(row(value, first, False))
                held, first, header = [], False, False
            yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(
                zip(*found) if found else [[]] * 5, PARTS)], schema=PARTS)
        if last := ended():
            yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*last), PARTS)], schema=PARTS)

    found = side_table(spark, "records", lines.mapInArrow(join, "value string, file string, start bigint, before boolean, after boolean"))
    # At most two parts for each block.
    order = Window.partitionBy("file").orderBy("start", F.desc("before"))
    parts = (found.where(F.col("start").isNotNull())
             .withColumn("record", F.sum((~F.col("before")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"), F.min("before").alias("headless"))
             .where(~F.col("headless")).select(F.array_join("parts.value", "\n").alias("value")))
    return (found.where(F.col("start").isNull()).select("value").unionByName(parts)
            .select(F.regexp_replace("value", "\r$", "").alias("value")).where(F.col("value") != ""))


def scan_csv(spark: SparkSession, path: str, schema: StructType,
             missing_tokens: tuple[str, ...] = PANDAS_NA_TOKENS, whole_files: bool = False) -> DataFrame:
    """A headered CSV read with an explicit schema; quoted fields may span
    lines; text cells equal to a missing token become NULL.  Large files are
    read by many tasks.  ``whole_files`` reads each file in one, which is right
    also for files with quotes inside unquoted fields."""
    if whole_files:
        df = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        df = csv_records(spark, path).select(F.from_csv("value", fields, {"escape": '"'}).alias("row")).select("row.*")
    if not missing_tokens:
        return df
    cols = [F.when(F.col(f.name).isin(*missing_tokens), F.lit(None).cast("string")).otherwise(F.col(f.name))
            .alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headered CSV written by :func:`write_csv` in many files, read back exactly."""
    return scan_csv(spark, path, schema, missing_tokens=(), whole_files=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV with quoting that survives commas, quotes, newlines and
    surrounding blanks (which Spark's writer would trim by default).  The
    path must not exist yet."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table or query of an external database, read in parallel ranges of a
    numeric column when one is given (otherwise by a single connection)."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    return reader.load()
