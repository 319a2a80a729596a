"""Replay-safe micro-batch sinks.

A ``foreachBatch`` sink may see the same epoch twice (a restart replays the
last uncommitted batch). Each epoch's output therefore goes to its own folder
``<table>/epoch=<n>``, written with ``overwrite``: a replay recomputes the
epoch against the table *as it was before that epoch* and replaces the
folder, so nothing is duplicated or lost. Readers see the union of all epoch
folders (``epoch`` becomes a partition column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.operators.keys import table_exists


class EpochTable:
    """A table made of one folder per micro-batch epoch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _all(self) -> DataFrame | None:
        if not table_exists(self.spark, self.path):
            return None
        full = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType())])
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def _none(self, schema: T.StructType) -> DataFrame:
        """No rows, known as such when a query is planned, so that joins with them fall away."""
        return self.spark.range(1).filter("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    def before(self, epoch: int) -> DataFrame:
        """Rows written by epochs earlier than ``epoch`` (empty when none)."""
        rows = self._all()
        if rows is None:
            return self._none(self.schema)
        return rows.filter(F.col("epoch") < epoch).drop("epoch")

    def at(self, epoch: int) -> DataFrame:
        """Rows written by ``epoch``."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/epoch={epoch}")

    def write(self, epoch: int, df: DataFrame) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/epoch={epoch}")

    def read(self) -> DataFrame:
        rows = self._all()
        if rows is None:
            return self._none(self.schema)
        return rows.drop("epoch")

    def read_with_epoch(self) -> DataFrame:
        """All rows with their ``epoch`` column."""
        rows = self._all()
        if rows is None:
            full = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType())])
            return self._none(full)
        return rows


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the greatest ``epoch`` per key: later micro-batches replace earlier rows."""
    cols = [c for c in df.columns if c not in keys and c != "epoch"]
    best = df.groupBy(*keys).agg(F.max(F.struct("epoch", *cols)).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder or a glob pattern. A single file is turned
    into a pattern that matches only itself (its last character as a class).
    """
    if any(ch in path for ch in "*?["):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
