"""Keyed row selection, inserts, upserts and quarantine.

The stored feeds are append-only logs in which a key may arrive many times.
"First wins" and "last wins" are decided by the unique ``seq`` column, never by
file order, so the answer does not depend on partitioning.

All selections here are aggregates (``min``/``max`` of a struct led by
``seq``) rather than ``row_number`` windows: an aggregate is combined map-side,
so a key that holds a third of all rows collapses to one row per task before
the shuffle instead of landing whole in one sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.session import new_table_path


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq",
                  last: bool = False) -> DataFrame:
    """Keep the row with the lowest (or, with ``last``, highest) ``order`` per key.

    Null keys form one group, as null-safe equality would. ``order`` must be
    unique for the result to be deterministic.
    """
    others = [c for c in df.columns if c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in others])
    agg = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
            .agg(agg.alias("__r"))
            .select(*[F.col(f"__r.{c}").alias(c) for c in df.columns]))


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_rows(batch: DataFrame, existing: DataFrame | None, keys: Sequence[str],
             order: str = "seq") -> DataFrame:
    """Rows of ``batch`` to insert: the first per key, and only keys ``existing`` lacks.

    Only the key columns of ``existing`` are read, and they are not
    de-duplicated first: the anti-join only tests existence, so repeated
    keys change nothing and a distinct would shuffle the history once more.
    """
    first = first_per_key(batch, keys, order)
    if existing is None:
        return first
    seen = existing.select(*keys)
    return first.join(seen, null_safe_on(first, seen, keys), "left_anti")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath.suffix("/_SUCCESS")) or fs.exists(hpath)


def append_new(spark: SparkSession, batch: DataFrame, table_path: str,
               keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Insert the rows of ``batch`` whose key the table at ``table_path`` lacks.

    First arrival wins; null equals null in keys. The new rows are written to
    a staging folder first and appended from there, so the anti-join is not
    re-evaluated against a table that already holds them. Returns the
    inserted rows, read back from the staging folder.
    """
    existing = spark.read.parquet(table_path) if table_exists(spark, table_path) else None
    if existing is not None:
        batch = batch.select(*existing.columns)
    inserted = new_rows(batch, existing, keys, order)
    staging = new_table_path(spark, "staging")
    inserted.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("append").parquet(table_path)
    return staged


def replace_by_key(spark: SparkSession, batch: DataFrame, current: str | None,
                   keys: Sequence[str], order: str = "seq") -> str:
    """Upsert whole records, last wins, into a new snapshot; returns its path.

    The rows of the snapshot at ``current`` (if any) and of ``batch`` are
    reduced to the row with the greatest ``order`` per key (an aggregate,
    combined map-side). The result is written to a fresh folder, whose
    ``_SUCCESS`` marker says it is complete; the snapshot read is never
    overwritten, so a failed run leaves the previous one intact.
    """
    rows = batch
    if current is not None:
        rows = spark.read.parquet(current).select(*batch.columns).unionByName(batch)
    path = new_table_path(spark, "snapshot")
    first_per_key(rows, keys, order, last=True).write.parquet(path)
    return path


def quarantine(df: DataFrame, checks: dict[str, Column], key_cols: Sequence[str]
               ) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass every check and one reject row per failed check.

    ``checks`` maps a reason to a boolean column that is true when the row
    fails. Rejects carry ``key_cols`` and ``reason``.
    """
    reasons = F.filter(
        F.array(*[F.when(fail, F.lit(reason)) for reason, fail in checks.items()]),
        lambda r: r.isNotNull())
    marked = df.withColumn("__reasons", reasons)
    valid = marked.filter(F.size("__reasons") == 0).drop("__reasons")
    rejects = (marked.filter(F.size("__reasons") > 0)
               .select(*key_cols, F.explode("__reasons").alias("reason")))
    return valid, rejects


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count is one cheap job over a small table. Above the bound the frame
    is returned unhinted and the planner (with adaptive execution) picks a
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
