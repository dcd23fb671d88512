"""Volatility, drawdowns and outliers of daily rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    expr,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    year,
)

from macropanel.analytics.daily import currency_date_window, with_log_returns
from macropanel.functions import bind
from macropanel.functions.numbers import array_median, percent_change

DAYS_PER_YEAR = 365


def annualised_volatility(sum_squared_returns: Column, span_days: Column) -> Column:
    """Return annualised volatility in percent, scaled by days to support any quote frequency."""
    return 100 * sqrt(DAYS_PER_YEAR * sum_squared_returns / span_days)


def compute_realized_volatility(daily_rates: DataFrame) -> DataFrame:
    """Compute volatility and the largest absolute log return per currency and calendar year."""
    log_return = col("move")
    returns = with_log_returns(daily_rates).filter(col("span").isNotNull())
    return returns.groupBy("currency_code", year("rate_date").alias("year")).agg(
        count("*").alias("n_moves"),
        F.sum("span").alias("span_days"),
        annualised_volatility(F.sum(log_return * log_return), F.sum("span")).alias(
            "volatility_pct"
        ),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def compute_rolling_volatility(
    daily_rates: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the rolling mean, range and volatility over a trailing window of calendar days."""
    over_clause = f"OVER (PARTITION BY currency_code ORDER BY rate_date RANGE {window_days - 1} PRECEDING)"

    def apply_window(aggregate: str) -> Column:
        return expr(f"{aggregate} {over_clause}")

    returns = with_log_returns(daily_rates).withColumn(
        "squared", col("move") * col("move")
    )
    return returns.select(
        "currency_code",
        "rate_date",
        "fx_rate",
        apply_window("count(*)").cast("int").alias("n_rates"),
        apply_window("avg(fx_rate)").alias("mean_rate"),
        apply_window("min(fx_rate)").alias("low_rate"),
        apply_window("max(fx_rate)").alias("high_rate"),
        annualised_volatility(
            apply_window("sum(squared)"), apply_window("sum(span)")
        ).alias("volatility_pct"),
    )


def compute_max_drawdown(daily_rates: DataFrame) -> DataFrame:
    """Compute each currency's maximum drawdown in USD terms, with start, end and recovery dates.

    The largest drawdown ending on a date starts at the lowest preceding rate, so a running minimum
    avoids comparing all date pairs. Ties are broken by earliest end, then earliest start.
    """
    currency_window = Window.partitionBy("currency_code")
    running_window = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rate_date = col("rate_date")
    rate = col("fx_rate")

    drawdowns = daily_rates.withColumn("ratio", rate / F.min(rate).over(running_window))
    drawdown_end = min_by(
        struct(rate_date, rate, "ratio"), struct(-col("ratio"), rate_date)
    )
    drawdowns = drawdowns.withColumn("end", drawdown_end.over(currency_window))
    is_start = (rate_date <= col("end.rate_date")) & (
        col("end.fx_rate") / rate == col("end.ratio")
    )
    drawdowns = drawdowns.withColumn(
        "start", F.min(when(is_start, struct(rate_date, rate))).over(currency_window)
    )

    is_recovered = (
        (col("end.ratio") > 1)
        & (rate_date > col("end.rate_date"))
        & (rate <= col("start.fx_rate"))
    )
    return drawdowns.groupBy("currency_code").agg(
        F.min("start.rate_date").alias("start_date"),
        F.min("end.rate_date").alias("end_date"),
        F.min("start.fx_rate").alias("start_rate"),
        F.min("end.fx_rate").alias("end_rate"),
        ((1 - F.min("start.fx_rate") / F.min("end.fx_rate")) * 100).alias("loss_pct"),
        F.min(when(is_recovered, rate_date)).alias("recovery_date"),
    )


def with_spike_flag(
    daily_rates: DataFrame, half_window: int = 5, factor: float = 3.0
) -> DataFrame:
    """Add `is_spike`, flagging rates more than `factor` times above or below their local median.

    `local_median` covers the current row and `half_window` rows on each side. It is null if the
    window has fewer than `half_window` rates or its range is too narrow for a spike, which avoids
    the array sort for nearly every row.
    """
    rate = col("fx_rate")

    def is_outlier(low: Column, high: Column) -> Column:
        return (rate / low > factor) | (rate / high < 1 / factor)

    window_rates = collect_list(rate).over(
        currency_date_window().rowsBetween(-half_window, half_window)
    )
    is_candidate = (size("near") >= half_window) & is_outlier(
        array_min("near"), array_max("near")
    )
    median = col("local_median")
    return (
        daily_rates.withColumn("near", window_rates)
        .withColumn(
            "local_median", when(is_candidate, bind(sort_array("near"), array_median))
        )
        .withColumn("is_spike", is_outlier(median, median).eqNullSafe(True))
        .drop("near")
    )


def detect_quote_spikes(daily_rates: DataFrame) -> DataFrame:
    """Return daily rates that are local outliers, such as those with a misplaced decimal point."""
    ratio = (col("fx_rate") / col("local_median")).alias("ratio")
    spikes = with_spike_flag(daily_rates).filter("is_spike")
    return spikes.select(
        "currency_code", "rate_date", "quote_id", "fx_rate", "local_median", ratio
    )


def detect_jumps(
    daily_rates: DataFrame, threshold_pct: float, max_gap_days: int
) -> DataFrame:
    """Find changes above `threshold_pct` between consecutive rates at most `max_gap_days` apart."""
    changes = with_log_returns(daily_rates).withColumn(
        "change_pct", percent_change("fx_rate", "previous_rate")
    )
    return changes.filter(
        (col("span") <= max_gap_days) & (F.abs("change_pct") > threshold_pct)
    )
