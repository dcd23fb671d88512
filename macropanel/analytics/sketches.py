"""Approximate quantiles and distinct counts over the feed, using fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    trunc,
    when,
    xxhash64,
    year,
)

from macropanel.analytics.daily import with_log_returns
from macropanel.functions.numbers import percent_change


def compute_return_quantiles(
    daily_rates: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of percentage returns per year, across all currencies."""
    returns = with_log_returns(daily_rates).filter(col("previous_rate").isNotNull())
    estimates = percentile_approx(
        percent_change("fx_rate", "previous_rate"),
        [percentile / 100 for percentile in percentiles],
        accuracy=int(1 / rank_error),
    )
    yearly = returns.groupBy(year("rate_date").alias("year")).agg(
        count("*").alias("n_moves"), estimates.alias("estimates")
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return yearly.select(
        "*", explode(percentile_map).alias("percentile", "move_pct")
    ).select("year", "percentile", "n_moves", "move_pct")


def compute_feed_coverage(quotes: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct currencies and currency-days per publication month and year.

    The feed is scanned once into monthly HyperLogLog sketches, which are merged for the yearly and
    overall totals. The standard error is 1.04 / sqrt(2 ** precision), or 0.8% by default.
    """

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(value, precision)

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    currency_day = when(
        col("obs_date").isNotNull(), xxhash64("currency_code", "obs_date")
    )
    month = trunc(col("published_at").cast("date"), "month")
    monthly_sketches = quotes.groupBy(month.alias("month")).agg(
        count("*").alias("n_rows"),
        build_sketch(xxhash64("currency_code")).alias("n_currencies"),
        build_sketch(currency_day).alias("n_currency_days"),
    )
    month_str = col("month").cast("string")
    periods = array(substring(month_str, 1, 7), substring(month_str, 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct("n_currencies"),
            estimate_distinct("n_currency_days"),
        )
    )
