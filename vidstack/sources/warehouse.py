"""The warehouse: versioned Parquet tables with switch-on-commit semantics.

Parquet files cannot be updated in place, so every mutation writes a new
version folder ``<root>/<table>/v<N>`` and readers take the highest version
whose ``_SUCCESS`` marker exists.  A crashed write leaves no marker and is
ignored, and a reader never sees a half-written version.  Appends (the fact
table) add files into the current version, partitioned by run.  A version that
changes some partitions only holds just these; ``v<N>.kept`` beside it lists the
folders of earlier versions that still count.  One writer per table is assumed.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidstack.session import scratch_path

_VERSION = re.compile(r"^v(\d+)(\.kept)?$")


def _for_partitioned_write(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution shuffle by those columns and
    split any partition above the advisory size, so each run gets a few
    well-sized files instead of one small file per task, and a run holding a
    large share of the rows is still written by several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def side_table(spark: SparkSession, name: str, df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet side table and return it read back.

    Without a path the table goes to a new folder under the checkpoint root.
    A given path must not exist yet: nothing already stored is replaced.
    """
    target = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


class Warehouse:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _numbered(self, name: str) -> list[int]:
        return sorted({int(m.group(1)) for d in list_dirs(self.spark, self._table_dir(name))
                       if (m := _VERSION.match(d))})

    def versions(self, name: str) -> list[int]:
        """Committed versions (those with a commit marker), oldest first."""
        return [v for v in self._numbered(name)
                if path_exists(self.spark, f"{self._table_dir(name)}/v{v}/_SUCCESS")]

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self._table_dir(name)}/v{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The current version of a table (an empty frame when it does not exist)."""
        path = self.current_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        tables = [self.spark.read.schema(schema).parquet(path)]
        earlier: dict[str, list[str]] = {}
        for folder in self._kept(path):
            earlier.setdefault(folder.split("/")[0], []).append(f"{self._table_dir(name)}/{folder}")
        for version, folders in earlier.items():
            base = f"{self._table_dir(name)}/{version}"
            tables.append(self.spark.read.schema(schema).option("basePath", base).parquet(*folders))
        return reduce(DataFrame.unionByName, tables).select(*schema.names)

    def _kept(self, path: str) -> list[str]:
        """Partition folders (``v3/deploy_id=7``) of earlier versions that belong to the version at ``path``."""
        listing = f"{path}.kept"
        return [row[0] for row in self.spark.read.text(listing).collect()] if path_exists(self.spark, listing) else []

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and switch readers to it.

        ``df`` may read the current version: the new one goes to a new folder,
        so no path is overwritten while it is read.
        """
        numbered = self._numbered(name)
        # Above every existing folder, committed or not: a folder left by a
        # stopped write is never reused or removed.
        target = f"{self._table_dir(name)}/v{(numbered[-1] + 1) if numbered else 1}"
        # Static partition mode, so even an empty table gets its commit marker.
        writer = _for_partitioned_write(df, partition_by).write.mode("errorifexists").option(
            "partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """A new version in which the rows of ``df`` stand for all partitions by ``column`` that they belong to.

        Only these partitions are written; the files of the others stay as they
        are and are listed.  ``df`` may read the current version.
        """
        path = self.current_path(name)
        changed = {f"{column}={row[0]}" for row in df.select(column).distinct().collect()}
        own = path.rsplit("/", 1)[1]
        folders = [*self._kept(path), *(f"{own}/{folder}" for folder in list_dirs(self.spark, path) if "=" in folder)]
        kept = [(folder,) for folder in folders if folder.split("/")[1] not in changed]
        target = f"{self._table_dir(name)}/v{self._numbered(name)[-1] + 1}"
        # Readers look for the list only once the version is committed.
        self.spark.createDataFrame(kept, "value string").coalesce(1).write.mode("errorifexists").text(f"{target}.kept")
        _for_partitioned_write(df, [column]).write.mode("errorifexists").option(
            "partitionOverwriteMode", "static").partitionBy(column).parquet(target)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows to the current version (creating version 1 if needed).

        Files appear one by one when the write commits, so a reader may see a
        part of it.  Callers add only rows that the table lacks, so a stopped
        append can simply run again.
        """
        path = self.current_path(name)
        if path is None:
            return self.write_version(name, df, partition_by)
        writer = _for_partitioned_write(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
