"""Row numbers, lags and running counts that split skewed groups across tasks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lag,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from macropanel.operators.skew import group_limit
from macropanel.session import materialize

# `monotonically_increasing_id` stores the row index in its low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add a global row number starting at `first`, sorted by `order`, which must have no ties.

    Each sorted partition numbers its own rows, offset by the total size of preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return indexed.withColumn(
        name, offset + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_id")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    crowded: Column | None,
) -> DataFrame:
    """Add the `value` of the preceding row in the same group as column `name`.

    Non-skewed groups use a window. Skewed groups, selected by `crowded`, get global row numbers and
    are self-joined on the previous row number.
    """
    lagged = lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    if crowded is None:
        return df.withColumn(name, lagged)
    numbered = with_position(df.filter(crowded), [*keys, *order], "_position")
    previous_rows = numbered.select(
        (col("_position") + 1).alias("_position"),
        struct(*keys).alias("_group"),
        col(value).alias("_value"),
    )
    joined = numbered.join(previous_rows, "_position", "left").select(
        *df.columns, when(col("_group") == struct(*keys), col("_value")).alias(name)
    )
    return df.filter(~crowded).withColumn(name, lagged).unionByName(joined)


def with_preceding_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column,
    name: str,
    crowded: Column | None,
) -> DataFrame:
    """Add the number of preceding rows in the same group that meet `condition` as column `name`.

    Non-skewed groups use a window. Skewed groups, selected by `crowded`, are split into consecutive
    slices, each counted independently and offset by the totals of the preceding slices.
    """

    def preceding_window(partition_by: Sequence[str], order_by: Sequence[str]):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    count = count_if(condition)
    if crowded is None:
        return df.withColumn(name, count.over(preceding_window(keys, order)))
    # Wrap the keys in a struct to make the join null-safe.
    slice_key = ["_group", "_slice"]
    slice_id = floor(col("_position") / group_limit(df.sparkSession))
    numbered = with_position(df.filter(crowded), [*keys, *order], "_position")
    sliced = numbered.withColumns({"_group": struct(*keys), "_slice": slice_id})
    offsets = sliced.groupBy(slice_key).agg(count.alias("_total"))
    offsets = offsets.withColumn(
        "_carried", F.sum("_total").over(preceding_window(["_group"], ["_slice"]))
    )
    total = zeroifnull("_carried") + count.over(
        preceding_window(slice_key, ["_position"])
    )
    skewed = sliced.join(offsets, slice_key).select(*df.columns, total.alias(name))
    non_skewed = df.filter(~crowded).withColumn(
        name, count.over(preceding_window(keys, order))
    )
    return non_skewed.unionByName(skewed)
