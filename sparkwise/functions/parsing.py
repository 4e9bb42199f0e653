"""Column expressions that validate and convert text fields.

Every check is written with ``try_cast`` so that a bad field yields null
instead of failing the task under ANSI mode, whatever order Catalyst evaluates
the conjuncts in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, inf and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed integer.
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A non-negative integer written with digits only.
DIGITS_PATTERN = r"^[0-9]+$"
# Characters trimmed around a delimited field: space, tab, carriage return.
FIELD_PADDING = " \t\r"

_MAX_DOUBLE = 1.7976931348623157e308


def trim_field(col: Column) -> Column:
    """Strip spaces, tabs and carriage returns from both ends of a field."""
    return F.btrim(col, F.lit(FIELD_PADDING))


def rtrim_field(col: Column) -> Column:
    """Strip trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(col, r"[ \t\r]+$", "")


def to_finite_double(col: Column) -> Column:
    """The field as a double when it is a finite decimal number, else null.

    Decimal text that overflows a double (``1e400``) is rejected as well.
    """
    value = col.try_cast("double")
    ok = col.rlike(DECIMAL_PATTERN) & (F.abs(value) <= F.lit(_MAX_DOUBLE))
    return F.when(ok, value)


def to_long(col: Column) -> Column:
    """The field as a 64-bit integer when it is an optionally signed integer that fits."""
    return F.when(col.rlike(SIGNED_INTEGER_PATTERN), col.try_cast("bigint"))


def to_int(col: Column) -> Column:
    """The field as a 32-bit integer when it is an optionally signed integer that fits."""
    return F.when(col.rlike(SIGNED_INTEGER_PATTERN), col.try_cast("int"))


def to_label(col: Column) -> Column:
    """A cluster label: digits only, fitting a 32-bit integer, else null."""
    return F.when(col.rlike(DIGITS_PATTERN), col.try_cast("int"))
