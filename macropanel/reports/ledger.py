"""The country list and per-country history ledgers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit

from macropanel.operators.ordering import with_preceding_count, with_position
from macropanel.reports.yoy import detect_skewed_names, build_report_rows, sorted_report
from macropanel.warehouse.star import Star

# Display headings for the ledger columns.
LEDGER_LABELS = {
    "year": "Reporting Year",
    "fx_rate": "Exchange Rate (Base USD)",
    "fx_net_change": "Net Currency Change",
    "fx_yoy_volatility_pct": "YoY Volatility (%)",
    "gdp_growth_pct": "GDP Growth Rate (%)",
    "inflation_rate_pct": "CPI Inflation Rate (%)",
}


def reported_countries(star: Star) -> DataFrame:
    """Return the distinct country names in the report as a `country` column."""
    country_keys = (
        star.facts.join(star.calendar(), "time_key").select("country_key").distinct()
    )
    countries = star.countries.join(country_keys, "country_key", "left_semi")
    return countries.select(col("country_name").alias("country")).distinct()


def country_list(star: Star) -> DataFrame:
    """Return the reported country names with their `position` in report order."""
    return with_position(reported_countries(star), ["country"], "position")


def country_slice(star: Star, country: str | None = None) -> DataFrame:
    """Return the report rows that match `country` exactly, defaulting to the first by name.

    Changes are computed per country name, so the filter can be pushed down to the dimension.
    """
    if country is None:
        country = reported_countries(star).agg(F.min("country")).first()[0]
    filtered_countries = star.countries.filter(col("country_name") == lit(country))
    return build_report_rows(star._replace(countries=filtered_countries))


def with_line_numbers(star: Star) -> DataFrame:
    """Return all report rows with a `line_no` within each country, latest year first."""
    desc_sort_keys = {"_year": -col("year"), "_key": bitwise_not("country_key")}
    numbered = with_preceding_count(
        build_report_rows(star).withColumns(desc_sort_keys),
        keys=["country"],
        order=list(desc_sort_keys),
        condition=lit(True),
        name="line_no",
        crowded=detect_skewed_names(star),
    )
    return numbered.withColumn("line_no", col("line_no") + 1).drop(*desc_sort_keys)


def with_display_headings(report: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, then the six ledger columns aliased to their display headings."""
    return report.select(
        *passthrough_cols,
        *(col(name).alias(label) for name, label in LEDGER_LABELS.items())
    )


def country_ledger(star: Star, country: str | None = None) -> DataFrame:
    """Return one country's history with display headings, latest year first."""
    return with_display_headings(sorted_report(country_slice(star, country)))
