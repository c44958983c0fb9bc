"""Money arithmetic on exact decimals.

A float discount multiplied into a decimal price turns the whole product into a double,
so discounts are first converted to a 4-place decimal and every product is rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.spec import MONEY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def discount_decimal(discount: Column | str) -> Column:
    """A single-precision discount as a decimal rounded half-up to 4 places (0.15 stays 0.15)."""
    return F.round(_c(discount).cast("decimal(20,10)"), 4).cast("decimal(5,4)")


def line_total(price: Column | str, quantity: Column | str, discount: Column | str | None = None) -> Column:
    """Line value as money: price x quantity, or net of the discount when one is given.

    The gross value is exact. The net value computes price x quantity x (1 - discount)
    exactly and rounds half-up once to 4 places.
    """
    gross = _c(price) * _c(quantity).cast("decimal(10,0)")
    if discount is None:
        return gross.cast(MONEY)
    net = gross * (F.lit(1).cast("decimal(1,0)") - discount_decimal(discount))
    return F.round(net, 4).cast(MONEY)


def exact_sum(col: Column | str) -> Column:
    """Sum of money values as decimal(38,4)."""
    return F.sum(_c(col)).cast("decimal(38,4)")
