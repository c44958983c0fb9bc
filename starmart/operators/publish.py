"""Storing a load's result: write it with what it set aside, check it, and only then publish it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.checks import breaks_row_rules, check_table
from starmart.session import scratch_path
from starmart.spec import TableSpec


class StarCheckFailed(RuntimeError):
    """A built table broke a key, reference, not-null or width rule; nothing was published."""

    def __init__(self, violations: int, sample: list):
        super().__init__(f"{violations} constraint violations, e.g. {sample}")
        self.violations = violations
        self.sample = sample


def refuse_violations(violations: DataFrame) -> None:
    """Raise ``StarCheckFailed`` if there is any violation."""
    sample = [tuple(r) for r in violations.limit(5).collect()]
    if sample:
        raise StarCheckFailed(violations.count(), sample)


def publish_table(table: DataFrame, quarantine: DataFrame, spec: TableSpec, folder: str | None = None,
                  dims: Mapping[str, DataFrame] | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``table`` and ``quarantine`` to a new folder, check the stored table and return it.

    ``folder`` must not exist yet; the default is a fresh one beside the checkpoints. Its ``published``
    marker is written last: a table that breaks a rule raises ``StarCheckFailed`` and has none.
    ``dims`` are the dimensions that references are checked against. Nulls and widths are counted while the table is written,
    so the stored rows are only searched for them if there are any.
    """
    spark = table.sparkSession
    folder = (folder or scratch_path(spark, spec.name)).rstrip("/")
    quarantine.write.parquet(f"{folder}/quarantine")
    written = Observation()
    table.observe(written, F.count_if(breaks_row_rules(spec)).alias("broken")).write.partitionBy(*partition_by).parquet(f"{folder}/{spec.name}")
    stored = spark.read.schema(table.schema).parquet(f"{folder}/{spec.name}").select(*spec.names)
    refuse_violations(check_table(stored, spec, dims, rows=written.get["broken"] > 0))
    spark.range(1).select(F.lit(spec.name).alias("table_name")).write.parquet(f"{folder}/published")
    return stored
