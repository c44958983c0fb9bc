"""Column expressions for business keys and declared text widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.spec import SMALLINT_MAX, SMALLINT_MIN


def normalize_key(col: Column | str) -> Column:
    """Business-key form that ignores case and trailing spaces (leading spaces stay).

    Order-entry databases compare ``nchar`` codes case-insensitively and ignore trailing
    padding; Spark's default comparison does neither, so keys are compared (and stored)
    in this form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c.cast("string")))


def key_text(col: Column | str) -> Column:
    """Integer business keys as their decimal text, for keys stored as text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def text_length(col: Column | str) -> Column:
    """Characters in a value after removing trailing spaces, as a declared width counts them."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(F.rtrim(c))


def too_wide(col: Column | str, width: int) -> Column:
    """True when a non-null text value exceeds its declared width; null never violates."""
    return F.coalesce(text_length(col) > F.lit(width), F.lit(False))


def outside_smallint(col: Column | str) -> Column:
    """True when a non-null integer cannot be stored as a smallint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c < F.lit(SMALLINT_MIN)) | (c > F.lit(SMALLINT_MAX)), F.lit(False))


def phone_digits(col: Column | str) -> Column:
    """Only the digits of a phone number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "")


def squash_name(col: Column | str) -> Column:
    """Lower-cased name with outer spaces removed and inner runs of spaces made one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.trim(c)), r" +", " ")
