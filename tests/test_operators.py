"""Operators on hand-made rows: calendar, keys, merge, ranking, updates, checks, money."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key
from starmart.functions.money import line_total
from starmart.operators.calendar import build_dim_time, date_spine, weekday_ordinals
from starmart.operators.checks import check_foreign_key, check_not_null, check_unique, check_width, row_count
from starmart.operators.keys import assign_keys
from starmart.operators.merge import RANK, merge_sources, merge_upsert, update_where
from starmart.operators.ranking import rank_within


def test_calendar_rows_and_labels(spark):
    cal = build_dim_time(spark)
    assert cal.count() == 28858
    rows = {r.time_key: r for r in cal.filter(F.col("time_key").isin(
        19701229, 19710101, 19710103, 19960704, 20000229, 20001231, 20230101, 20491231)).collect()}
    expect = {  # day, day of week, day of year, week, quarter
        19701229: ("Tuesday", "3", "363", "53", "Fourth"), 19710101: ("Friday", "6", "1", "1", "First"),
        19710103: ("Sunday", "1", "3", "2", "First"), 19960704: ("Thursday", "5", "186", "27", "Third"),
        20000229: ("Tuesday", "3", "60", "10", "First"), 20001231: ("Sunday", "1", "366", "54", "Fourth"),
        20230101: ("Sunday", "1", "1", "1", "First"), 20491231: ("Friday", "6", "365", "53", "Fourth"),
    }
    for k, (day, dow, doy, week, q) in expect.items():
        r = rows[k]
        assert (r.day, r.day_of_week, r.day_of_year, r.week_of_year, r.quarter_of_year) == (day, dow, doy, week, q)
    assert sorted(r.time_key for r in cal.filter("week_of_year = '54'").collect()) == [19721231, 20001231, 20281231]


def test_week_of_year_matches_sunday_weeks(spark):
    for r in build_dim_time(spark).select("date", "week_of_year").collect():
        d = r.date
        u = int(d.strftime("%U"))
        expected = u if dt.date(d.year, 1, 1).weekday() == 6 else u + 1
        assert int(r.week_of_year) == expected


def test_calendar_ignores_session_time_zone(spark):
    before = build_dim_time(spark).select("time_key", "date").collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    try:
        after = build_dim_time(spark).select("time_key", "date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_empty_spine(spark):
    assert date_spine(spark, dt.date(2020, 1, 2), dt.date(2020, 1, 1)).count() == 0


def test_weekday_ordinals(spark):
    ords = weekday_ordinals(date_spine(spark, dt.date(1970, 12, 29), dt.date(2050, 1, 1)))
    got = {r.date.date(): (r.weekday_in_month, r.weekday_in_quarter, r.weekday_in_year) for r in ords.filter(
        F.col("date").isin(*[dt.datetime(1970, 12, 29), dt.datetime(1996, 7, 4), dt.datetime(2000, 2, 29),
                             dt.datetime(2000, 12, 31)])).collect()}
    assert got == {dt.date(1970, 12, 29): (1, 1, 1), dt.date(1996, 7, 4): (1, 1, 27),
                   dt.date(2000, 2, 29): (5, 9, 9), dt.date(2000, 12, 31): (5, 14, 53)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_keys_dense_and_partition_independent(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    keyed = assign_keys(df, "k", ["id"], start=10, num_partitions=parts).collect()
    got = sorted((r.id, r.k) for r in keyed)
    assert got == [(i, 11 + n) for n, i in enumerate(sorted(ids))]


def test_one_pass_merge_equals_sequential_upserts(spark):
    a = [(1, "a1", 10), (2, "a2", 20), (3, "a3", None)]
    b = [(2, "b2", 21), (3, None, 31), (4, "b4", 40)]
    schema = "k long, name string, price int"
    da, db = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    staged = da.withColumn(RANK, F.lit(1)).unionByName(db.withColumn(RANK, F.lit(2)))
    one = merge_sources(staged, ["k"], ["name"]).drop("_first_rank")
    empty = spark.createDataFrame([], schema)
    seq = merge_upsert(merge_upsert(empty, da, ["k"], ["name"]), db, ["k"], ["name"])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, seq.collect()))
    # An update to null is applied; insert-only columns keep the first source's value.
    assert sorted(map(tuple, one.collect())) == [(1, "a1", 10), (2, "b2", 20), (3, None, None), (4, "b4", 40)]


def test_rank_within_matches_pandas(spark):
    rows = [("x", 5), ("x", 7), ("x", 7), ("x", 1), ("y", 3), ("y", 3), ("z", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = sorted(map(tuple, rank_within(df, ["g"], [F.col("v").desc()], ["v"]).select("g", "v", "rank").collect()))
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="min", ascending=False).astype(int)
    assert got == sorted(map(tuple, pdf.itertuples(index=False)))


def test_update_sees_the_old_row(spark):
    df = spark.createDataFrame([(1, 10, True), (2, 20, False), (3, 30, None)], "a int, b int, p boolean")
    out = update_where(df, {"a": F.col("b"), "b": F.col("a")}, where=F.col("p")).orderBy("b").collect()
    assert [(r.a, r.b) for r in out] == [(10, 1), (2, 20), (3, 30)]


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame([(1, "ok", 7), (1, "way too long", None), (2, None, 9)], "k long, name string, fk long")
    dim = spark.createDataFrame([(7,)], "id long")
    assert check_unique(df, ["k"], "t").count() == 2
    assert check_not_null(df, ["name", "fk"], "t", ["k"]).count() == 2
    assert [r.row_key for r in check_width(df, {"name": 5}, "t", ["k"]).collect()] == ["1"]
    assert [r.row_key for r in check_foreign_key(df, "fk", dim, "id", "t", ["k"]).collect()] == ["2"]
    assert row_count(df.limit(0)).first().row_counts == 0


def test_money_is_exact(spark):
    df = spark.createDataFrame([Row(p=decimal.Decimal("999.9000"), q=50, d=0.15)],
                               "p decimal(19,4), q int, d float")
    r = df.select(line_total("p", "q").alias("g"), line_total("p", "q", "d").alias("n")).first()
    assert r.g == decimal.Decimal("49995.0000") and r.n == decimal.Decimal("42495.7500")


def test_normalize_key_keeps_leading_spaces(spark):
    df = spark.createDataFrame([(" ab  ",), ("Ab",), (None,)], "c string")
    assert [r.k for r in df.select(normalize_key("c").alias("k")).collect()] == [" AB", "AB", None]


def test_tables_create_refresh_insert(spark, scratch):
    import os

    from starmart.sources.tables import conform, create_table, full_refresh, insert_rows
    from starmart.spec import DIM_TIME, QUARANTINE

    path = os.path.join(scratch, "q")
    assert create_table(spark, path, QUARANTINE).count() == 0
    insert_rows(spark, path, QUARANTINE, [{"table_name": "t", "reason": "r"}, ("t", "oltp1", "7", "r2")])
    assert spark.read.parquet(path).count() == 2
    full_refresh(spark.createDataFrame([("u", "x")], "table_name string, reason string"), path, QUARANTINE)
    rows = spark.read.parquet(path).collect()
    assert [(r.table_name, r.source_db, r.reason) for r in rows] == [("u", None, "x")]
    typed = conform(spark.createDataFrame([(19700101,)], "time_key long"), DIM_TIME)
    assert typed.schema == DIM_TIME.schema


def test_date_helpers(spark):
    from starmart.functions.dates import add_days, parse_date

    r = spark.createDataFrame([("12/29/1970",)], "s string").select(parse_date("s").alias("d")).select(
        "d", add_days("d", 3).alias("e")).first()
    assert r.d == dt.datetime(1970, 12, 29) and r.e == dt.datetime(1971, 1, 1)


def test_integer_references_and_keys_are_checked_without_moving_rows(spark):
    dim = spark.range(1, 100_001).selectExpr("cast(id AS int) AS k").filter("k NOT IN (7, 70000)")
    rows = spark.range(1, 100_001).selectExpr("id", "cast(id AS int) AS ref").union(spark.createDataFrame([(0, None), (-5, -5), (7, 7)], "id long, ref int"))
    found = check_foreign_key(rows, "ref", dim, "k", "t", ["id"])
    assert sorted(r.row_key for r in found.collect()) == ["-5", "7", "7", "70000"]
    repeated = check_unique(rows, ["id"], "t")
    assert [r.row_key for r in repeated.collect()] == ["7", "7"]
    assert "Join" not in repeated._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_only_fetched_near_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "a", 2), (4, None, 1), (5, None, 1)], "id long, k string, v int")
    repeated = check_unique(rows, ["k", "v"], "t", ["id"])
    assert sorted(r.row_key for r in repeated.collect()) == ["1", "2"]
    assert "LeftSemi" in repeated._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_facts_break_both_keys(spark):
    from starmart.operators.checks import check_table
    from starmart.spec import FACT_ORDERS

    keys = [(1, 1, 1, 20250101), (1, 1, 1, 20250101), (2, 1, 1, 20250101), (2, 1, 2, 20250101), (3, 1, 1, 20250101), (None, 1, 1, 20250101)]
    facts = spark.createDataFrame(keys, "product_key long, customer_key long, supplier_key long, order_date_key int")
    found = sorted((r.column_name.count(",") + 1, r.row_key) for r in check_table(facts, FACT_ORDERS, rows=False).collect())
    assert found == [(3, "1|1|1|20250101"), (3, "1|1|1|20250101"), (3, "2|1|1|20250101"), (3, "2|1|2|20250101"),
                     (4, "1|1|1|20250101"), (4, "1|1|1|20250101")]


def test_missing_references_are_found_without_a_join(spark, scratch):
    import os

    from starmart.plans.audits import source_orphans
    from tests.sources import write_sources

    orders = [{"order_id": 1, "source_db": "oltp1", "customer_id": "ab "}, {"order_id": 2, "source_db": "oltp2"}, {"order_id": 3}]
    lines = [{"order_id": o, "source_db": db} for o, db in ((1, "oltp1"), (2, "oltp1"), (2, "oltp1"), (2, "oltp2"), (3, None), (None, "oltp1"))]
    root = write_sources(spark, os.path.join(scratch, "orphans"), {
        "orders": orders, "order_details": lines, "customers": [{"customer_id": "AB", "source_db": "oltp1"}]})
    found = source_orphans(spark, root)
    assert sorted(map(tuple, found.collect()), key=str) == [("line.order", "oltp1", "2", 2), ("line.order", None, "3", 1)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
