"""The year-over-year report: each yearly rate with its change from the previous row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    lag,
    posexplode,
    sort_array,
    struct,
)

from macropanel.analytics.daily import compute_annual_mean_rates
from macropanel.analytics.releases import get_latest_values
from macropanel.functions.numbers import finite, percent_change
from macropanel.functions.series import in_years
from macropanel.operators.ordering import with_lag
from macropanel.operators.skew import detect_skewed_keys
from macropanel.settings import DEFAULT_SETTINGS, STORED_INDICATORS, LoadSettings
from macropanel.sources.schemas import REPORT
from macropanel.warehouse import panel, series
from macropanel.warehouse.star import Star

# Approximate number of facts per country. Only used to tune skew detection for duplicate names.
_YEARS_PER_COUNTRY = 16


def build_report_rows(star: Star, *extra_cols: str) -> DataFrame:
    """Build the unsorted report rows, including `country_key`, `region` and any `extra_cols`.

    The previous rate is a lag partitioned by country name and ordered by year, then key. It spans
    missing years and does not skip null rates. Apply year filters only to the result.
    """
    lagged = with_lag(
        star.joined().withColumnRenamed("country_name", "country"),
        keys=["country"],
        order=["year", "country_key"],
        value="fx_rate",
        name="previous_rate",
        crowded=detect_skewed_names(star),
    )
    return _with_yoy_changes(lagged).select(
        "country_key", "region", *REPORT.columns, *extra_cols
    )


def detect_skewed_names(star: Star) -> Column | None:
    """Return a predicate on `country` for names shared by many keys, using only the dimension."""
    countries = star.countries.withColumnRenamed("country_name", "country")
    return detect_skewed_keys(countries, ["country"], weight=_YEARS_PER_COUNTRY)


def report_order() -> list[Column]:
    """Order by name, latest year first. The key breaks ties and lets a sort split a skewed name."""
    return [asc("country"), desc("year"), desc("country_key")]


def sorted_report(report: DataFrame) -> DataFrame:
    """Sort the rows in report order and select the seven report columns."""
    return report.orderBy(report_order()).select(*REPORT.columns)


def report_head(report: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows in report order with their `position`, without a full sort."""
    head = report.orderBy(report_order()).limit(limit)
    row = struct(*REPORT.columns).alias("row")
    sortable_row = struct("country", -col("year"), -col("country_key"), row)
    sorted_entries = head.agg(sort_array(collect_list(sortable_row)).alias("entries"))
    numbered = sorted_entries.select(posexplode("entries").alias("index", "entry"))
    return numbered.select((col("index") + 1).alias("position"), "entry.row.*")


def report_from_flat_feeds(
    registry: DataFrame,
    quotes: DataFrame,
    overrides: DataFrame,
    releases: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the report per registry entry directly from daily quotes and indicator releases."""
    # Do not filter quotes by year early: out-of-range quotes still prevent the fallback rate.
    rates = series.with_overrides(
        series.pack_rates(compute_annual_mean_rates(quotes)), overrides
    )
    releases_in_range = releases.filter(in_years(settings.years))
    indicators = series.pack_indicators(
        get_latest_values(releases_in_range, STORED_INDICATORS)
    )
    aligned = panel.align_years(
        panel.attach_series(registry, rates, indicators, settings)
    )
    yearly_measures = aligned.filter(in_years(settings.years)).select(
        "ordinal",
        col("country_name").alias("country"),
        "year",
        finite("fx_rate").alias("fx_rate"),
        col("gdp").alias("gdp_growth_pct"),
        col("inflation").alias("inflation_rate_pct"),
    )
    previous_rate = lag("fx_rate").over(Window.partitionBy("ordinal").orderBy("year"))
    report = _with_yoy_changes(
        yearly_measures.withColumn("previous_rate", previous_rate)
    )
    return report.select("ordinal", *REPORT.columns)


def _with_yoy_changes(df: DataFrame) -> DataFrame:
    """Add the rate changes. `fx_yoy_volatility_pct` is a signed change, not a dispersion measure."""
    return df.withColumns(
        {
            "fx_net_change": col("fx_rate") - col("previous_rate"),
            "fx_yoy_volatility_pct": percent_change("fx_rate", "previous_rate"),
        }
    )
