"""Numeric expressions that handle nulls, NaN and numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def is_finite_array(values: Column, length: int) -> Column:
    """Check whether an array contains exactly ``length`` finite numbers. Never null."""
    return ((F.array_size(values) == length) & F.forall(values, is_finite)).eqNullSafe(
        True
    )


def truncate(value: Column) -> Column:
    """Truncate towards zero. The result stays a double to avoid overflow on large values."""
    return F.coalesce(value.try_cast("bigint"), value)


def decimal_number(text: Column) -> Column:
    """Parse a string as a finite decimal number. Anything else, such as ``nan``, ``1f`` or ``0x1p3``, gives null."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def round_metric(value: Column | str, digits: int) -> Column:
    """Round an output metric half to even and cast it to a 32-bit float."""
    return F.bround(value, digits).cast("float")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
