"""Dense, repeatable surrogate keys without a single-task global sort.

``row_number()`` over an unpartitioned window numbers rows in one task, and
``monotonically_increasing_id`` leaves gaps. Instead the new rows are range-partitioned on
the numbering order and sorted inside each partition; ``monotonically_increasing_id`` then
yields (partition index, position in partition). The rows are checkpointed so that both
passes below see the same partitions; the per-partition row counts (one number per
partition, a bound fixed by the partition count) reach the driver, become running offsets,
and return to the executors as one array literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize, shuffle_partitions

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def assign_keys(df: DataFrame, key_col: str, order_by: Sequence[str | Column], start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start + 1 .. start + n`` in ``order_by`` order, without gaps.

    ``order_by`` must be a total order (ties get arbitrary but distinct numbers).
    """
    spark = df.sparkSession
    n_parts = num_partitions or shuffle_partitions(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranked = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranked = materialize(ranked)
    ranked = ranked.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    # One count per partition: n_parts numbers at most.
    counts = dict(ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select("_part", "n").collect())
    offsets, running = [], 0
    for part in range(n_parts):
        offsets.append(running)
        running += int(counts.get(part, 0))
    offset = F.element_at(F.lit(offsets).cast("array<long>"), F.col("_part").cast("int") + 1)
    keyed = ranked.withColumn(
        key_col, (F.lit(start) + offset + F.col("_pos") + F.lit(1)).cast("long"))
    return keyed.drop("_mid", "_part", "_pos")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key of a table (0 when empty); a single scalar reaches the driver."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
