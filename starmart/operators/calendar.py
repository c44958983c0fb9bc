"""Calendar generation: a day spine, weekday ordinals and the calendar dimension.

The spine is ``spark.range`` over the day count, so generation is spread over tasks and the
whole dimension is one projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, day_name, month_name, quarter_name, week_of_year

# Default calendar range: 1970-12-29 up to, not including, 2050-01-01.
CALENDAR_START = dt.date(1970, 12, 29)
CALENDAR_END = dt.date(2050, 1, 1)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, num_partitions: int | None = None) -> DataFrame:
    """One row per day in ``[start, end)`` as column ``date`` (a timestamp at midnight).

    ``start >= end`` gives no rows.
    """
    n_days = max((end - start).days, 0)
    ids = spark.range(0, n_days, 1, num_partitions) if num_partitions else spark.range(0, n_days)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return ids.select(day.cast("timestamp_ntz").alias("date"))


def weekday_ordinals(df: DataFrame, date_col: str = "date") -> DataFrame:
    """How often the row's weekday has occurred so far in its month, quarter and year.

    Counting starts at the first row of each period present in ``df``, so a spine that
    starts mid-month counts from its first day. Each window is partitioned by period and
    weekday, which keeps every partition to at most 53 rows per year.
    """
    d = F.col(date_col)
    dow = F.dayofweek(d)
    out = df
    for name, period in (("weekday_in_month", "month"), ("weekday_in_quarter", "quarter"), ("weekday_in_year", "year")):
        w = Window.partitionBy(F.trunc(d.cast("date"), period), dow).orderBy(d)
        out = out.withColumn(name, F.row_number().over(w))
    return out


def build_dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The 11-column calendar dimension keyed by the yyyyMMdd integer."""
    d = F.col("date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("time_key"),
        d.alias("date"),
        day_name(d).alias("day"),
        F.dayofweek(d).cast("string").alias("day_of_week"),
        F.dayofmonth(d).cast("string").alias("day_of_month"),
        F.dayofyear(d).cast("string").alias("day_of_year"),
        week_of_year(d).cast("string").alias("week_of_year"),
        month_name(d).alias("month"),
        F.month(d).cast("string").alias("month_of_year"),
        quarter_name(d).alias("quarter_of_year"),
        F.year(d).cast("string").alias("year"),
    )


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    """Row count of the calendar, known without scanning it."""
    return max((end - start).days, 0)
