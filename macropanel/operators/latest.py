"""Deduplication and latest-record selection that never send all rows of a hot key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, struct

from macropanel.operators.skew import (
    SkewSample,
    repartition_small_input,
    broadcast_if_small,
    detect_skewed_keys,
)


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str | None = None,
) -> DataFrame:
    """Return the latest row per key by `order_by`, or only the keys and `column` if it is given.

    Partial aggregation reduces each key map-side before the shuffle. Spark cannot prune columns
    inside the aggregated struct, and selecting the full row shuffles the `order_by` columns twice.
    """
    if column is not None:
        return df.groupBy(*keys).agg(max_by(column, struct(*order_by)).alias(column))
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_rows = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_row")
    )
    return latest_rows.select(*keys, "_row.*")


def get_latest_per_period(
    df: DataFrame,
    series_col: str,
    period_col: str,
    parse_period: Callable[[str], Column],
    order_by: Sequence[str],
    skew_sample: SkewSample | None = None,
) -> DataFrame:
    """Return the latest row per series and period, partitioned by series and sorted by period.

    `parse_period` converts the raw period column to a calendar period of bounded cardinality, or to
    null to drop the row. Pre-aggregating saves nothing when most periods have a single row, and a
    window lets one shuffle serve both deduplication and all later per-series work. Skewed series
    are split off and pre-aggregated across the cluster to one row per period. Pass `skew_sample` to
    avoid scanning `df` for skew detection.
    """
    skew_sample = skew_sample or SkewSample(df)
    is_skewed = detect_skewed_keys(skew_sample.rows, [series_col], skew_sample.weight)
    if is_skewed is None:
        parsed = repartition_small_input(df, series_col).withColumn(
            period_col, parse_period(period_col)
        )
    else:
        parsed = df.withColumn(period_col, parse_period(period_col))
        skewed_latest = latest(
            parsed.filter(is_skewed), [series_col, period_col], order_by
        )
        parsed = parsed.filter(~is_skewed).unionByName(skewed_latest)
    next_period = lead(period_col).over(
        Window.partitionBy(series_col).orderBy(period_col, *order_by)
    )
    is_last = col(period_col).isNotNull() & ~next_period.eqNullSafe(col(period_col))
    return parsed.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def deduplicate(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, assuming that rows with equal `id_cols` are identical."""
    return df.dropDuplicates(list(id_cols))


def deduplicate_wide_rows(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows by finding duplicate IDs first and shuffling only the matching rows."""
    duplicate_ids = broadcast_if_small(
        df.groupBy(*id_cols).count().filter("count > 1").drop("count")
    )
    deduped = df.join(duplicate_ids, list(id_cols), "left_semi").distinct()
    return repartition_small_input(
        df.join(duplicate_ids, list(id_cols), "left_anti")
    ).unionByName(deduped)
