"""Reading the raw extracts and reducing them to current rows.

Every source table holds the rows of all order-entry databases, tagged by ``source_db``.
A key may be extracted several times (later extracts carry changes) and whole rows may be
replayed; ``latest_rows`` keeps one current row per key and source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key
from starmart.spec import SOURCE_SCHEMAS, SOURCES


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/src_{table}.parquet"


class Extracts(str):
    """A folder of extracts seen through an extract-time window ``[since, before)``.

    It is the folder path itself (a ``str``), so every loader accepts it unchanged; tables
    with an ``extracted_at`` column are filtered to the window when read, which gives
    point-in-time rebuilds (``before``) and later-window loads (``since``). Tables without
    an extract time (categories, shippers) are always read whole.
    """

    since: str | None
    before: str | None

    def __new__(cls, path: str, since: str | None = None, before: str | None = None):
        obj = super().__new__(cls, path)
        obj.since, obj.before = since, before
        return obj


def read_source(spark: SparkSession, root: str, table: str, sources: Sequence[str] | None = SOURCES) -> DataFrame:
    """Read one extract table with its declared schema, keeping rows of the given sources.

    ``sources=None`` keeps every row, including rows with an unknown or null ``source_db``.
    The source filter (and the extract-time window of an ``Extracts`` root) reaches the
    Parquet scan as a pushed filter.
    """
    schema = SOURCE_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(source_path(root, table))
    if sources is not None:
        df = df.filter(F.col("source_db").isin(list(sources)))
    if "extracted_at" in schema.names:
        since, before = getattr(root, "since", None), getattr(root, "before", None)
        if since is not None:
            df = df.filter(F.col("extracted_at") >= F.lit(since).cast("timestamp_ntz"))
        if before is not None:
            df = df.filter(F.col("extracted_at") < F.lit(before).cast("timestamp_ntz"))
    return df


def latest_rows(df: DataFrame, keys: Sequence[str | Column], order_col: str = "extracted_at",
                key_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on ``order_col`` are exact copies in well-formed extracts; for any other tie
    the greatest whole row wins, so the choice is repeatable. One shuffle on the key, with
    map-side partial aggregation folding repeats before they cross the network. Key columns
    given by name are passed through as grouped, so the result stays known to be
    partitioned by them and a later join or grouping on the key needs no new exchange.
    """
    if all(isinstance(k, str) for k in keys):
        rest = [c for c in df.columns if c not in keys and c != order_col]
        packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in rest])
        grouped = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
        return grouped.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(key_names) if key_names else [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    rest = [c for c in df.columns if c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in rest])
    grouped = df.groupBy(*[c.alias(n) for c, n in zip(key_cols, names)]).agg(F.max(packed).alias("_row"))
    return grouped.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])


def latest_rows_by_normalized_key(df: DataFrame, key: str, per: Sequence[str] = ("source_db",)) -> DataFrame:
    """``latest_rows`` where the key is compared ignoring case and trailing spaces."""
    out = latest_rows(df, [*per, normalize_key(key)], key_names=[*per, "_nkey"])
    return out


def one_row_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables without an extract time (rows sharing a key are copies)."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    grouped = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
    return grouped.select(*keys, *[F.col(f"_row.{c}") for c in rest]).select(*df.columns)


def distinct_lines(df: DataFrame) -> DataFrame:
    """Order lines with exact replays removed; lines differing in any column all stay."""
    return df.distinct()
