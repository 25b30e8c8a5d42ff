"""Reading landing tables and writing model tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Readers never infer JSON; payloads stay text until a model parses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_TABLES = ("roster", "player_polls", "archive_polls", "src_games",
                  "game_responses", "poll_responses", "feed_keys")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Scan a landing table that lives in an existing database (for example the
    Postgres landing schema) instead of Parquet.  With a numeric
    ``partition_column`` and bounds the read is split into ``partitions``
    parallel range queries."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class StoredTable:
    """A table kept as numbered parts in one folder.

    ``append`` adds a part, and ``replace`` adds one that hides all parts before it.  A part counts from the moment
    Spark marks it complete, so a stopped write leaves the table as it was, a reader never meets half a table, and rows
    once appended are never rewritten.  Hidden parts stay in the folder for readers that still scan them.  A table has
    one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str | None = None):
        """Without a schema, columns are those of the rows written, and an empty folder cannot be read."""
        self.spark, self.path = spark, path
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        self.schema = schema and T.StructType([T.StructField(f.name, f.dataType) for f in schema])

    def _scan(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(os.path.join(self.path, part) for part in parts))

    def _folders(self) -> list[str]:
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in files.listStatus(root)) if files.exists(root) else []
        return [n for n in names if n.endswith(("-whole", "-more"))]

    def parts(self) -> list[str]:
        """The folders that hold the table's rows now: the newest complete whole part and what was appended since."""
        current = []
        for name in self._folders():
            if table_exists(self.spark, os.path.join(self.path, name, "_SUCCESS")):
                current = [name] if name.endswith("-whole") else current + [name]
        return current

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        last = max((int(n.split("-")[0]) for n in self._folders()), default=0)
        part = f"{last + 1:09d}-{kind}"
        rows = rows.select(*self.schema.fieldNames()) if self.schema else rows
        rows.write.parquet(os.path.join(self.path, part))
        return self._scan([part])

    def read(self) -> DataFrame:
        parts = self.parts()
        return self._scan(parts) if parts or not self.schema else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows; returns a scan of these rows alone."""
        return self._write(rows, "more")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace all rows; returns a scan of the new ones.  ``rows`` may be computed from the table itself."""
        return self._write(rows, "whole")

    def clear(self) -> None:
        """Leave the table empty, with its columns."""
        self.replace(self.spark.createDataFrame([], self.schema))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Fully replace the table at ``path`` with ``df`` and return a scan of it.

    Writing and re-reading cuts the lineage, so downstream models start from
    the stored table instead of recomputing their inputs.  The old rows stay
    readable until the new ones are complete (``StoredTable``).
    """
    return StoredTable(df.sparkSession, path, df.schema).replace(df)
