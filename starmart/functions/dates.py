"""Calendar column expressions, computed from date parts only.

Everything here works on ``date`` or ``timestamp_ntz`` values and never goes through the
session time zone (``date_format`` does, and ``weekofyear``/``dayname``/``monthname`` follow
ISO or abbreviated conventions that the warehouse calendar does not use).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full weekday names, Sunday first (day-of-week 1 is Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Full month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Quarter labels for quarters 1 to 4.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d: Column | str) -> Column:
    """The date as a yyyyMMdd integer."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d: Column | str) -> Column:
    """Full weekday name."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(_c(d)))


def month_name(d: Column | str) -> Column:
    """Full month name."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_c(d)))


def quarter_name(d: Column | str) -> Column:
    """First, Second, Third or Fourth; null for anything else."""
    q = F.quarter(_c(d))
    expr = None
    for i, name in enumerate(QUARTER_NAMES, start=1):
        expr = F.when(q == i, F.lit(name)) if expr is None else expr.when(q == i, F.lit(name))
    return expr


def week_of_year(d: Column | str) -> Column:
    """Week number 1..54 where week 1 holds 1 January and weeks start on Sunday.

    This is not ISO week numbering: the first partial week counts as week 1.
    """
    d = _c(d)
    first_dow = F.dayofweek(F.trunc(d.cast("date"), "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def add_days(d: Column | str, n: Column | int) -> Column:
    """Add days to a timestamp, keeping its time of day."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add("DAY", n, _c(d))


def parse_date(s: Column | str) -> Column:
    """Read month-first date text such as ``12/29/1970`` as a timestamp without zone."""
    return F.to_timestamp_ntz(_c(s), F.lit("MM/dd/yyyy"))


def month_start(d: Column | str) -> Column:
    """First day of the value's calendar month, as a date."""
    return F.trunc(_c(d).cast("date"), "month")
