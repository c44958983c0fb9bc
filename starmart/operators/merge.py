"""Upserts without ``MERGE``: multi-source consolidation in one aggregation.

A sequence of ``MERGE`` statements (target, then source 1, then source 2, ...) where a match
overwrites only some columns is equivalent, once each source holds a key at most once, to
one grouping on the key over the union of all inputs ranked 0 (target), 1, 2, ...:

* update columns come from the highest-ranked row holding the key,
* every other column comes from the lowest-ranked row holding it,
* an existing surrogate key comes from the target row.

That is one shuffle on the merge key however many sources there are, and keys held by a
single input never need a join. ``min_by``/``max_by`` keep null values, so an update to
null is applied as written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, max_key

RANK = "_source_rank"
FIRST_RANK = "_first_rank"


def merge_sources(staged: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                  target: DataFrame | None = None, surrogate_key: str | None = None) -> DataFrame:
    """Consolidate ranked source rows (and an optional target) on ``keys``.

    ``staged`` holds the source rows with an integer ``_source_rank`` (1 = loaded first);
    each (key, rank) must occur once. ``target`` holds the existing table; its rows rank 0.
    Returns one row per key with the target's columns, the existing ``surrogate_key``
    (null for new keys) and ``_first_rank``, the rank of the first input holding the key.
    """
    keys = list(keys)
    update_cols = list(update_cols)
    value_cols = [c for c in staged.columns if c not in keys and c != RANK]
    keep_cols = [c for c in value_cols if c not in update_cols]

    parts = staged.select(*keys, F.col(RANK).cast("int").alias(RANK), *value_cols)
    if surrogate_key is not None:
        parts = parts.withColumn(surrogate_key, F.lit(None).cast("long"))
    if target is not None:
        tgt = target.select(*keys, F.lit(0).alias(RANK), *value_cols, *([surrogate_key] if surrogate_key else []))
        parts = tgt.unionByName(parts)

    aggs: list[Column] = [F.min(RANK).alias(FIRST_RANK)]
    if keep_cols:
        aggs.append(F.min_by(F.struct(*keep_cols), F.col(RANK)).alias("_first"))
    if update_cols:
        aggs.append(F.max_by(F.struct(*update_cols), F.col(RANK)).alias("_last"))
    if surrogate_key is not None:
        aggs.append(F.max(F.when(F.col(RANK) == 0, F.col(surrogate_key))).alias(surrogate_key))

    merged = parts.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for c in value_cols:
        cols.append(F.col(f"_last.{c}" if c in update_cols else f"_first.{c}").alias(c))
    if surrogate_key is not None:
        cols.append(F.col(surrogate_key))
    cols.append(F.col(FIRST_RANK))
    return merged.select(*cols)


def merge_with_keys(staged: DataFrame, keys: Sequence[str], update_cols: Sequence[str], surrogate_key: str,
                    order_by: Sequence[str], target: DataFrame | None = None) -> DataFrame:
    """``merge_sources`` followed by dense keys for new rows.

    Existing keys never change; new rows are numbered upward from the target's largest key
    in order of the first source holding them, then ``order_by``.
    """
    merged = merge_sources(staged, keys, update_cols, target=target, surrogate_key=surrogate_key)
    if target is None:
        return assign_keys(merged.drop(surrogate_key), surrogate_key, [FIRST_RANK, *order_by]).drop(FIRST_RANK)
    start = max_key(target, surrogate_key)
    old = merged.filter(F.col(surrogate_key).isNotNull())
    new = assign_keys(merged.filter(F.col(surrogate_key).isNull()).drop(surrogate_key), surrogate_key,
                      [FIRST_RANK, *order_by], start=start)
    return old.unionByName(new).drop(FIRST_RANK)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """One ``MERGE``: matched rows take ``update_cols`` from ``source``, new rows are inserted
    whole and target-only rows stay. ``source`` must hold each key once."""
    staged = source.withColumn(RANK, F.lit(1))
    cols = [c for c in target.columns]
    return merge_sources(staged.select(*cols, RANK), keys, update_cols, target=target).drop(FIRST_RANK)


def rank_sources(df: DataFrame, sources: Sequence[str], col: str = "source_db") -> DataFrame:
    """Tag each row with the load position of its source (1 = first)."""
    expr = None
    for i, s in enumerate(sources, start=1):
        expr = F.when(F.col(col) == s, F.lit(i)) if expr is None else expr.when(F.col(col) == s, F.lit(i))
    return df.withColumn(RANK, expr).filter(F.col(RANK).isNotNull())


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e, ... [WHERE p]``: every right-hand side sees the old row.

    All assignments are evaluated in one projection over the input columns, so an assignment
    never sees another assignment's new value. Rows failing ``where`` (or where it is null)
    keep their values.
    """
    out = {}
    for name, expr in assignments.items():
        new = expr if where is None else F.when(where, expr).otherwise(F.col(name))
        out[name] = new.cast(df.schema[name].dataType) if name in df.columns else new
    return df.withColumns(out)
