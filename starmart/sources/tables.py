"""Writing warehouse tables with their declared schema.

Values are converted to the declared types on write, as an insert into a typed table
converts them; columns a row does not supply become typed nulls. Widths and required
columns are not enforced here: the checks in ``starmart.operators.checks`` do that before
a build is published.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.spec import TableSpec


def _typed(df: DataFrame, spec: TableSpec) -> list:
    cols = []
    for c in spec.columns:
        src = F.col(c.name) if c.name in df.columns else F.lit(None)
        cols.append(src.cast(c.dtype).alias(c.name))
    return cols


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in declared order and types; missing columns are typed nulls.

    With ANSI mode on (the default) a value that does not fit its type (a quantity of
    40,000 into a smallint) fails the cast instead of wrapping, so run the domain checks
    first to quarantine such rows.
    """
    return df.select(*_typed(df, spec))


def create_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Create an empty table with the declared schema (replacing nothing that exists)."""
    empty = spark.createDataFrame([], spec.schema)
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def full_refresh(df: DataFrame, path: str, spec: TableSpec) -> DataFrame:
    """Replace the table's contents with ``df``, so a rerun starts clean."""
    writer = conform_for_write(df, spec).write.mode("overwrite")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_rows(spark: SparkSession, path: str, spec: TableSpec, rows: DataFrame | Iterable[tuple | dict]) -> None:
    """Append a query result or literal rows to the table."""
    df = rows if isinstance(rows, DataFrame) else _literal_rows(spark, spec, rows)
    writer = conform_for_write(df, spec).write.mode("append")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(path)


def conform_for_write(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``conform`` plus the table's partition columns, when ``df`` carries them."""
    return df.select(*_typed(df, spec), *[F.col(p) for p in spec.partition_by if p in df.columns])


def _literal_rows(spark: SparkSession, spec: TableSpec, rows: Iterable[tuple | dict]) -> DataFrame:
    tuples = [tuple(r.get(c.name) for c in spec.columns) if isinstance(r, dict) else tuple(r) for r in rows]
    return spark.createDataFrame(tuples, spec.schema)
