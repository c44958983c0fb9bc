"""Join operators of the star load: lookups and the match split of a merge.

Only the calendar is always broadcast: it has one row per day of a fixed range. Everything
else is left to Spark's join selection, which broadcasts by size in bytes, and to adaptive
execution, which also splits skewed partitions of sort-merge joins (a hot product or customer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, table: DataFrame, left_on: Sequence[Column | str], right_on: Sequence[str],
           columns: dict[str, str], how: str = "inner") -> DataFrame:
    """Fetch ``columns`` (table column -> output name) of ``table`` where keys match."""
    side = table.select(*[F.col(k).alias(f"_lk{i}") for i, k in enumerate(right_on)],
                        *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = None
    for i, k in enumerate(left_on):
        left = F.col(k) if isinstance(k, str) else k
        term = left == F.col(f"_lk{i}")
        cond = term if cond is None else cond & term
    out = df.join(side, cond, how)
    return out.drop(*[f"_lk{i}" for i in range(len(right_on))])


def lookup_key(df: DataFrame, dim: DataFrame, left_on: Column | str, business_key: str, key: str,
               how: str = "inner", alias: str | None = None) -> DataFrame:
    """Swap a business key for a dimension's surrogate key."""
    return lookup(df, dim, [left_on], [business_key], {key: alias or key}, how)


def lookup_dates(df: DataFrame, calendar: DataFrame, roles: dict[str, str], optional: Sequence[str] = ()) -> DataFrame:
    """Join the calendar once per date role (date column -> key column) by exact equality.

    Roles in ``optional`` are left-joined, so a missing date yields a null key instead of
    dropping the row. The calendar has one row per day of a fixed range and is broadcast.
    """
    cal = F.broadcast(calendar.select("date", "time_key"))
    out = df
    for date_col, key_col in roles.items():
        side = cal.select(F.col("date").alias(f"_d_{key_col}"), F.col("time_key").alias(key_col))
        how = "left" if date_col in optional else "inner"
        out = out.join(side, F.col(date_col) == F.col(f"_d_{key_col}"), how).drop(f"_d_{key_col}")
    return out


def match_split(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split source rows into (matched, new) against the target's keys: a semi and an anti join."""
    tkeys = target.select(*keys).distinct()
    return source.join(tkeys, list(keys), "left_semi"), source.join(tkeys, list(keys), "left_anti")
