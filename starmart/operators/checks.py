"""Table checks that stand in for the constraints Parquet cannot enforce, and row counts.

Each check returns a DataFrame of violations with the columns
``table_name, check_name, column_name, row_key``; an empty result means the table passes.
``row_key`` is the row's primary-key values joined by ``|``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.functions.keys import outside_smallint, too_wide
from starmart.spec import TableSpec

#: Hashes that tell where keys repeat: their list is short enough to go to every task.
KEY_BUCKETS = 100_000
VIOLATION_COLUMNS = ["table_name", "check_name", "column_name", "row_key"]


def _row_key(keys: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def _violations(df: DataFrame, table: str, check: str, column: str, keys: Sequence[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     F.lit(column).alias("column_name"), _row_key(keys).alias("row_key"))


def _filled(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])


def near_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose non-null key occurs more than once, and few others.

    Repeated keys are told by which of ``KEY_BUCKETS`` their hash falls in, so that the rows are not moved to find them.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    rows = df.filter(_filled(keys))
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select(bucket.alias("_bucket")).distinct()
    return rows.join(F.broadcast(repeated), bucket == F.col("_bucket"), "left_semi")


def check_unique(df: DataFrame, keys: Sequence[str], table: str, row_key: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-null key occurs more than once (one row per offending row)."""
    keys = list(keys)
    if list(row_key or keys) == keys:  # the rows of a key look the same here: no need to fetch them
        repeated = df.filter(_filled(keys)).groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
        repeated = repeated.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    else:
        repeated = with_key_count(near_repeated(df, keys), keys, "_n").filter(F.col("_n") > 1)
    return _violations(repeated, table, "unique", ",".join(keys), row_key or keys)


def _ranges_with_orphans(values: DataFrame, keys: DataFrame) -> DataFrame:
    """The ranges of 32,768 integers in which some value is not among the keys."""
    def bitmaps(df: DataFrame, known: bool) -> DataFrame:
        value = F.col(df.columns[0])
        bits = df.groupBy(F.bitmap_bucket_number(value).alias("_range")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("_bits"))
        return bits.withColumn("_known", F.when(F.lit(known), F.col("_bits")))

    both = bitmaps(values, False).unionByName(bitmaps(keys.filter("_fk IS NOT NULL"), True)).groupBy("_range").agg(
        F.bitmap_count(F.bitmap_or_agg("_bits")).alias("_all"), F.bitmap_count(F.bitmap_or_agg("_known")).alias("_found"))
    return both.filter("_all > _found").select("_range")


def check_foreign_key(df: DataFrame, column: str, dim: DataFrame, dim_key: str, table: str,
                      row_key: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``column`` finds no ``dim_key`` in ``dim``.

    Integer keys are first compared as bitmaps, so that only rows near a missing key are joined.
    """
    keys, rows = dim.select(F.col(dim_key).alias("_fk")).distinct(), df.filter(F.col(column).isNotNull())
    if all(isinstance(t, IntegralType) for t in (df.schema[column].dataType, dim.schema[dim_key].dataType)):
        rows = rows.join(F.broadcast(_ranges_with_orphans(rows.select(column), keys)), F.bitmap_bucket_number(column) == F.col("_range"), "left_semi")
    orphans = rows.join(keys, F.col(column) == F.col("_fk"), "left_anti")
    return _violations(orphans, table, "foreign_key", column, row_key)


def check_rows(df: DataFrame, required: Sequence[str], widths: Mapping[str, int], table: str, row_key: Sequence[str]) -> DataFrame:
    """Null and width violations of every row, found in one pass: one per row, check and column."""
    found = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"))) for c in required]
    found += [F.when(too_wide(c, w), F.struct(F.lit("width").alias("check_name"), F.lit(c).alias("column_name"))) for c, w in widths.items()]
    if not found:
        return _empty(df)
    each = df.select(_row_key(row_key).alias("row_key"), F.explode(F.filter(F.array(*found), lambda v: v.isNotNull())).alias("v"))
    return each.select(F.lit(table).alias("table_name"), "v.check_name", "v.column_name", "row_key")


def check_not_null(df: DataFrame, columns: Sequence[str], table: str, row_key: Sequence[str]) -> DataFrame:
    """One violation per row and required column holding null."""
    return check_rows(df, columns, {}, table, row_key)


def check_width(df: DataFrame, widths: Mapping[str, int], table: str, row_key: Sequence[str]) -> DataFrame:
    """One violation per row and text column longer than its width (trailing spaces not counted)."""
    return check_rows(df, [], widths, table, row_key)


def breaks_row_rules(spec: TableSpec) -> Column:
    """Whether a required column of the row is null or a text is wider than its column."""
    return reduce(Column.__or__, [*[F.col(c).isNull() for c in spec.required], *[too_wide(c, w) for c, w in spec.widths.items()]], F.lit(False))


def check_table(df: DataFrame, spec: TableSpec, dims: Mapping[str, DataFrame] | None = None, rows: bool = True) -> DataFrame:
    """All checks of one table: keys unique, references found, required filled, widths kept.

    ``rows=False`` leaves out the last two, for tables whose rows were found to keep them as they were written.
    """
    row_key = list(spec.primary_key)
    # Rows that share a primary key also share a business key within it.
    within = spec.business_key and set(spec.business_key) < set(spec.primary_key)
    parts = [check_unique(near_repeated(df, spec.business_key) if within else df, spec.primary_key, spec.name, row_key)]
    if spec.business_key and spec.business_key != spec.primary_key:
        parts.append(check_unique(df, spec.business_key, spec.name, row_key))
    if rows:
        parts.append(check_rows(df, spec.required, spec.widths, spec.name, row_key))
    for column, dim_name, dim_key in spec.foreign_keys:
        if dims is not None and dim_name in dims:
            parts.append(check_foreign_key(df, column, dims[dim_name], dim_key, spec.name, row_key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_flags(columns: Mapping[str, int | None]) -> dict[str, Column]:
    """Violation predicates: text longer than its width, or integers outside smallint (width None)."""
    return {c: (too_wide(c, w) if w is not None else outside_smallint(c)) for c, w in columns.items()}


def _empty(df: DataFrame) -> DataFrame:
    return _violations(df.limit(0), "", "", "", [])


def row_count(df: DataFrame) -> DataFrame:
    """``SELECT count(*)``: one row, 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_counts"))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """``UNION``: combine by position and remove duplicate rows."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out.distinct()


def labelled_count(df: DataFrame, source_type: str, table_name: str) -> DataFrame:
    """A row count tagged with where it was taken."""
    return row_count(df).select(F.lit(source_type).alias("source_type"), F.lit(table_name).alias("table_name"),
                                F.col("row_counts"))


def reconcile_counts(sources: Mapping[str, DataFrame], target_name: str, target: DataFrame) -> DataFrame:
    """One OLTP row per source table and one OLAP row for the target, as one lazy plan.

    The labels always differ, so the rows are combined without a distinct.
    """
    parts = [labelled_count(df, "OLTP", name) for name, df in sources.items()]
    parts.append(labelled_count(target, "OLAP", target_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_key_count(df: DataFrame, keys: Sequence[str], name: str = "_key_rows", where: Column | None = None) -> DataFrame:
    """Add ``name``: how many rows (passing ``where``, when given) share the row's key.

    The count is aggregated map-side first and joined back, rather than computed by a
    window, so a key holding a large share of all rows never has to be sorted in one
    task; the count side has one row per key, which lets adaptive execution split a hot
    key's partition of the join. Rows with a null key component get no count (null).
    """
    keys = list(keys)
    counted = df if where is None else df.filter(where)
    aliases = [f"_count_key{i}" for i in range(len(keys))]
    counts = counted.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).agg(
        F.count(F.lit(1)).alias(name))
    cond = None
    for k, a in zip(keys, aliases):
        term = F.col(k) == F.col(a)
        cond = term if cond is None else cond & term
    return df.join(counts, cond, "left").drop(*aliases)
