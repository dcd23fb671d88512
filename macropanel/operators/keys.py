"""Key constraint checks. Parquet does not enforce keys, so they are validated before each write."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, desc

from macropanel.operators.skew import detect_skewed_keys

_EXAMPLES_IN_MESSAGE = 5


class KeyViolationError(ValueError):
    """Raised when rows about to be written have a duplicate, null or unknown key."""


def has_null(keys: Sequence[str]) -> Column:
    """Return a condition that is true when any key column is null."""
    return reduce(operator.or_, (col(key).isNull() for key in keys))


def find_duplicate_or_null_keys(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate or null values of `keys`, with their `n_rows` and `n_distinct_rows`.

    Rows with equal `id_cols` are exact duplicates, so no other column is read. Most keys are
    unique, and a window filters those out before the expensive distinct count. Skewed keys bypass
    the window and rely on partial aggregation.
    """
    is_skewed = detect_skewed_keys(df, keys)
    non_skewed = df if is_skewed is None else df.filter(~is_skewed)
    with_size = non_skewed.withColumn(
        "_size", count("*").over(Window.partitionBy(*keys))
    )
    candidates = with_size.filter((col("_size") > 1) | has_null(keys)).drop("_size")
    if is_skewed is not None:
        candidates = candidates.unionByName(df.filter(is_skewed))
    key_counts = candidates.groupBy(*keys).agg(
        count("*").alias("n_rows"), count_distinct(*id_cols).alias("n_distinct_rows")
    )
    return key_counts.filter((col("n_rows") > 1) | has_null(keys))


def require_unique_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `KeyViolationError` on duplicate or null keys, listing the most frequent ones."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    violations = key_counts.filter((col("n_rows") > 1) | has_null(keys))
    examples = violations.orderBy(desc("n_rows")).take(_EXAMPLES_IN_MESSAGE)
    if examples:
        details = ", ".join(str(row.asDict()) for row in examples)
        raise KeyViolationError(
            f"{table_name} has repeated or null keys, such as {details}"
        )


def require_known_keys(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], dimension_name: str
) -> None:
    """Raise `KeyViolationError` if any foreign key in `df` is missing from `dimension`."""
    unmatched = df.select(*keys).join(dimension, list(keys), "left_anti")
    examples = unmatched.take(_EXAMPLES_IN_MESSAGE)
    if examples:
        details = ", ".join(str(row.asDict()) for row in examples)
        raise KeyViolationError(f"{dimension_name} lacks keys such as {details}")
