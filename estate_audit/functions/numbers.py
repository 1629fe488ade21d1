"""Loosely typed numbers and blank tests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_int_or_zero(col: Column | str) -> Column:
    """Parses a number and truncates it toward zero; junk, blank or null give 0."""
    return F.coalesce(_c(col).cast("string").try_cast("double").try_cast("long"), F.lit(0).cast("long"))


def digits_to_int(col: Column | str, default: int | None = None) -> Column:
    """A value made only of the digits 0-9 as a long, else the default.

    "2.0", "-1", " 2", "2" before a line break and "n/a" all give the default.
    """
    s = _c(col).cast("string")
    fallback = F.lit(default).cast("long")
    return F.when(s.rlike(r"^[0-9]+\z"), F.coalesce(s.try_cast("long"), fallback)).otherwise(fallback)


def usable_digits(col: Column | str) -> Column:
    """Digits-only value as a long, else null."""
    s = _c(col).cast("string")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("long"))


def integer_value(col: Column | str) -> Column:
    """An integer written as text (optionally negative) as a long, else null."""
    s = _c(col).cast("string")
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("long"))


def boolean_value(col: Column | str) -> Column:
    """'true' or 'false' in any case as a boolean, else null."""
    s = F.lower(_c(col).cast("string"))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def convert_text(col: Column | str, dtype: T.DataType) -> Column:
    """Converts a blob value (text) to a column type; unconvertible values give null."""
    if isinstance(dtype, T.LongType):
        return integer_value(col)
    if isinstance(dtype, T.BooleanType):
        return boolean_value(col)
    if isinstance(dtype, T.DoubleType):
        return _c(col).try_cast("double")
    return _c(col).cast("string")


def zero_value(dtype: T.DataType) -> Column:
    """The value a blob may overwrite besides null: 0, false or ''."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return F.lit(0.0)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit("")


def is_blank(col: Column | str, dtype: T.DataType) -> Column:
    """True where a value may be filled in: null, or the zero value of its type (0, false, '')."""
    c = _c(col)
    return c.isNull() | (c == zero_value(dtype))


def fill_from_blob(start: Column, blob_value: Column, dtype: T.DataType) -> Column:
    """Blob filling: a null start takes the blob's value; 0, false or '' takes it only
    when the blob has a usable value; any other start stays."""
    value = convert_text(blob_value, dtype)
    return (
        F.when(start.isNull(), value)
        .when((start == zero_value(dtype)) & value.isNotNull(), value)
        .otherwise(start)
    )
