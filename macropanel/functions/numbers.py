"""Numeric column helpers. Spark treats NaN as a number, so jobs convert it to null on input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, nanvl, shiftright, try_divide, when

from macropanel.functions import as_column


def nan_to_null(value: Column | str) -> Column:
    """Cast the value to double and replace NaN with null."""
    return nanvl(as_column(value).cast("double"), lit(None))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite. Spark sorts NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Check whether the value is finite and positive, as required for a valid exchange rate."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), as_column(value))


def percent_change(value: Column | str, baseline: Column | str) -> Column:
    """Return the signed percent change from `baseline`, or null if `baseline` is zero."""
    value = as_column(value)
    baseline = as_column(baseline)
    return try_divide(value - baseline, baseline) * 100


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [`low`, `high`]. Null bounds are ignored and null values stay null."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_median(values: Column | str) -> Column:
    """Return the exact median of a sorted array without nulls, or null if it is empty."""
    values = as_column(values)
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
