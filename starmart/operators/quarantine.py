"""Quarantine: rows a load refuses, kept with the first rule they break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "_reason"


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate holds, else null."""
    return F.coalesce(*[F.when(pred, F.lit(name)) for name, pred in rules]) if rules else F.lit(None).cast("string")


def with_reason(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    return df.withColumn(REASON, first_reason(rules))


def passed(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REASON).isNull()).drop(REASON)


def quarantined(df: DataFrame, table_name: str, row_key: Column) -> DataFrame:
    """Rows that broke a rule as ``table_name, source_db, row_key, reason``."""
    return df.filter(F.col(REASON).isNotNull()).select(
        F.lit(table_name).alias("table_name"), F.col("source_db"), row_key.cast("string").alias("row_key"),
        F.col(REASON).alias("reason"))
