"""Headline KPIs per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from macropanel.functions import labels
from macropanel.operators.latest import latest
from macropanel.sources.schemas import MEASURES
from macropanel.warehouse.star import Star


def year_slice(report: DataFrame, year: int) -> DataFrame:
    """Filter the report to one year. Its changes remain relative to earlier years."""
    return report.filter(col("year") == year)


def with_display_labels(report: DataFrame) -> DataFrame:
    """Format the report's measures as display labels."""
    return report.select(
        "country_key",
        "country",
        "year",
        labels.rate_label("fx_rate").alias("rate_label"),
        labels.delta_label("fx_net_change", "fx_yoy_volatility_pct").alias(
            "delta_label"
        ),
        labels.movement_flag("fx_yoy_volatility_pct").alias("movement_flag"),
        labels.percent_label("gdp_growth_pct").alias("gdp_label"),
        labels.percent_label("inflation_rate_pct").alias("inflation_label"),
    )


def kpi_cards(report: DataFrame, year: int) -> DataFrame:
    """Return one KPI card per country that has a report row for `year`."""
    return with_display_labels(year_slice(report, year)).drop("year")


def latest_complete_year(star: Star) -> DataFrame:
    """Return each country's latest year with all measures and its lag behind the latest overall."""
    complete_facts = (
        star.joined()
        .dropna(subset=list(MEASURES))
        .select("country_key", "year", *MEASURES)
    )
    max_year = complete_facts.agg(F.max("year")).scalar()
    latest_facts = latest(complete_facts, ["country_key"], ["year"])
    return star.countries.join(latest_facts, "country_key", "left").select(
        "country_key",
        col("country_name").alias("country"),
        "year",
        *MEASURES,
        (max_year - col("year")).alias("years_behind"),
    )


def top_depreciations(report: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's largest rate increases. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("year").orderBy(
        desc("fx_yoy_volatility_pct"), "country_key"
    )
    ranked = report.filter(col("fx_yoy_volatility_pct") > 0).select(
        "year",
        row_number().over(rank_window).alias("position"),
        "country_key",
        "country",
        "fx_rate",
        "fx_yoy_volatility_pct",
        "inflation_rate_pct",
    )
    return ranked.filter(col("position") <= limit)
