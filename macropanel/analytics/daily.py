"""Deduplicate the raw quote feed to one rate per currency and day, and aggregate it by period."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    month,
    sequence,
    trunc,
    year,
    zeroifnull,
)

from macropanel.functions.dates import iso_date, year_from_date_text
from macropanel.functions.numbers import finite, is_positive, percent_change
from macropanel.operators.latest import latest, get_latest_per_period
from macropanel.operators.skew import SkewSample, repartition_small_input
from macropanel.settings import BASE_CURRENCY
from macropanel.sources.schemas import QUOTE_ORDER

DAY_KEY = ("currency_code", "rate_date")


def currency_date_window() -> WindowSpec:
    """Return a per-currency window ordered by date. Daily grain bounds it, even for hot keys."""
    return Window.partitionBy("currency_code").orderBy("rate_date")


def get_daily_rates(quotes: DataFrame, census: SkewSample | None = None) -> DataFrame:
    """Return the latest quote with a finite positive rate per currency and valid `rate_date`.

    The output is partitioned by currency and sorted by date. Pass a skew sample of the quotes as
    `census` to skip the scan for skewed currencies.
    """
    return get_latest_per_period(
        _filter_valid_quotes(quotes), *DAY_KEY, iso_date, QUOTE_ORDER, census
    )


def with_log_returns(daily_rates: DataFrame) -> DataFrame:
    """Add the previous date and rate, the log return (`move`) and the elapsed days (`span`)."""
    lagged = daily_rates.withColumns(
        {
            "previous_date": lag("rate_date").over(currency_date_window()),
            "previous_rate": lag("fx_rate").over(currency_date_window()),
        }
    )
    return lagged.withColumns(
        {
            "move": log(col("fx_rate") / col("previous_rate")),
            "span": datediff("rate_date", "previous_date"),
        }
    )


def yearly_rates(daily_rates: DataFrame) -> DataFrame:
    """Compute the mean `fx_rate`, `n_days` and `last_date` per currency and calendar year."""
    return daily_rates.groupBy("currency_code", year("rate_date").alias("year")).agg(
        avg("fx_rate").alias("fx_rate"),
        count("*").alias("n_days"),
        F.max("rate_date").alias("last_date"),
    )


def compute_annual_mean_rates(quotes: DataFrame) -> DataFrame:
    """Compute yearly means using the load's lenient rules: any date with a year, any finite rate.

    Raw date strings have unbounded cardinality, so quotes are never partitioned by currency alone.
    """
    dedup_key = ("currency_code", "obs_date")
    rate = finite("fx_rate")
    return (
        latest(
            repartition_small_input(quotes, *dedup_key),
            dedup_key,
            QUOTE_ORDER,
            "fx_rate",
        )
        .groupBy("currency_code", year_from_date_text("obs_date").alias("year"))
        .agg(
            avg(rate).alias("fx_rate"),
            count("*").alias("n_dates"),
            count(rate).alias("n_rates"),
        )
        .dropna(subset="year")
    )


def forward_fill_rates(
    daily_rates: DataFrame, max_age_days: int | None = None
) -> DataFrame:
    """Forward-fill each rate over the calendar days until the next one, adding `age_days`.

    If set, `max_age_days` limits the fill and also extends the final rate by that many days.
    """
    gap_days = datediff(lead("rate_date").over(currency_date_window()), "rate_date") - 1
    fill_days = (
        zeroifnull(gap_days)
        if max_age_days is None
        else least(gap_days, lit(max_age_days))
    )
    filled = daily_rates.withColumn("oldest", fill_days).withColumn(
        "age_days", explode(sequence(lit(0), "oldest"))
    )
    return filled.select(
        "currency_code",
        date_add("rate_date", "age_days").alias("rate_date"),
        "fx_rate",
        "age_days",
    )


def compute_monthly_summary(daily_rates: DataFrame) -> DataFrame:
    """Compute monthly OHLC and mean rates, and the year-over-year change in the close."""
    monthly = daily_rates.groupBy(
        "currency_code", trunc("rate_date", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("n_days"),
        min_by("fx_rate", "rate_date").alias("open_rate"),
        F.max("fx_rate").alias("high_rate"),
        F.min("fx_rate").alias("low_rate"),
        max_by("fx_rate", "rate_date").alias("close_rate"),
        avg("fx_rate").alias("mean_rate"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("currency_code").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly.withColumn(
        "earlier", F.max("close_rate").over(prior_year_window)
    ).select(*monthly.columns, percent_change("close_rate", "earlier").alias("yoy_pct"))


def get_most_used_currency(registry: DataFrame) -> str | None:
    """Return the most frequent non-USD currency in the registry, breaking ties by lowest code."""
    non_base = registry.filter(col("currency_code") != BASE_CURRENCY)
    ranked = (
        non_base.groupBy("currency_code")
        .count()
        .orderBy(desc("count"), "currency_code")
    )
    top_row = ranked.first()
    return top_row["currency_code"] if top_row else None


def compute_cross_rates(
    quotes: DataFrame, base_code: str | None, max_age_days: int = 7
) -> DataFrame:
    """Compute yearly mean cross rates against `base_code`, using days with a recent base rate."""
    base_code = lit(base_code).cast("string")
    base_quotes = _filter_valid_quotes(quotes).filter(col("currency_code") == base_code)
    parsed = base_quotes.withColumn("rate_date", iso_date("rate_date")).dropna(
        subset="rate_date"
    )
    base_daily = latest(parsed, DAY_KEY, QUOTE_ORDER)
    base_rates = forward_fill_rates(base_daily, max_age_days).select(
        "rate_date", col("fx_rate").alias("base_rate")
    )
    # Safe to broadcast: at most one base rate per calendar day, regardless of feed size.
    joined = get_daily_rates(quotes).join(broadcast(base_rates), "rate_date")
    return joined.groupBy("currency_code", year("rate_date").alias("year")).agg(
        base_code.alias("base_code"),
        count("*").alias("n_days"),
        avg(col("fx_rate") / col("base_rate")).alias("cross_rate"),
    )


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a finite positive rate and rename the unparsed date to `rate_date`."""
    return quotes.filter(is_positive("fx_rate")).withColumnRenamed(
        "obs_date", "rate_date"
    )
