"""Ranking within groups that may be arbitrarily large.

``Window.partitionBy(g).orderBy(v)`` sends every row of a group to one task; a category
holding a third of all products would then be ranked by a single task. Here the rows are
numbered in one distributed sort (``assign_keys``: range partitioning plus per-partition
offsets), and each row's rank follows from two small aggregations:

* the position where its group starts, and
* for ``rank`` semantics, the position where its run of equal values starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], value_cols: Sequence[str],
                out_col: str = "rank", ties: str = "rank") -> DataFrame:
    """Add ``out_col``: the row's rank within its group in ``order_cols`` order.

    ``value_cols`` are the columns the order compares (equal values tie under ``ties="rank"``:
    1 + the number of rows ordered strictly before). ``ties="row_number"`` requires
    ``order_cols`` to be a total order within the group and numbers rows 1, 2, 3, ...
    """
    group_cols = list(group_cols)
    pos = assign_keys(df, "_gpos", [*[F.col(g) for g in group_cols], *order_cols])
    starts = pos.groupBy(*group_cols).agg(F.min("_gpos").alias("_gstart"))
    out = pos.join(starts, group_cols, "inner")
    if ties == "rank":
        runs = pos.groupBy(*group_cols, *value_cols).agg(F.min("_gpos").alias("_rstart"))
        out = out.join(runs, [*group_cols, *value_cols], "inner")
        rank = F.col("_rstart") - F.col("_gstart") + 1
    elif ties == "row_number":
        rank = F.col("_gpos") - F.col("_gstart") + 1
    else:
        raise ValueError(f"unknown ties mode {ties!r}")
    return out.withColumn(out_col, rank.cast("int")).drop("_gpos", "_gstart", "_rstart")
