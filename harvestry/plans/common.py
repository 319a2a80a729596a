"""Helpers shared by the jobs: input tables, result sinks, and SQL fragments for
the DuckDB statements that state what several jobs return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.session import new_table_path
from harvestry.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def write_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and read it back.

    Reading back cuts the lineage: later steps start from the stored rows,
    which also survive the loss of the executors that computed them.
    """
    path = new_table_path(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


# --- SQL fragments (DuckDB dialect) for the statements of job results ---

# One Unicode white-space character (same class as harvestry.functions.text.WS).
SQL_WS = r"[\s\p{Z}\x{0B}\x{85}]"


def sql_blank(x: str) -> str:
    """SQL: ``x`` is null or only white space."""
    return f"({x} IS NULL OR regexp_full_match({x}, '{SQL_WS}*'))"


def sql_trim(x: str) -> str:
    """SQL: ``x`` without leading or trailing Unicode white space."""
    return f"regexp_replace({x}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_date(x: str) -> str:
    """SQL: the first ten characters of ``x`` as a date when they are a valid yyyy-MM-dd date."""
    head = f"substr({x}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)")


def sql_decimal(x: str) -> str:
    """SQL: the trimmed text read as a finite decimal number, else null."""
    t = sql_trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END)")


def sql_first(table: str, key: str, where: str = "TRUE") -> str:
    """SQL: the lowest-seq row of ``table`` per ``key`` among rows satisfying ``where``."""
    return (f"SELECT * FROM {table} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq) = 1")
