"""Regional summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    try_element_at,
    when,
)

from macropanel.analytics.daily import get_daily_rates, yearly_rates
from macropanel.analytics.releases import build_indicator_panel
from macropanel.operators.medians import compute_exact_medians
from macropanel.operators.skew import salted_join
from macropanel.settings import BASE_CURRENCY
from macropanel.warehouse.series import pack_rates


def region_year_rollup(report: DataFrame, max_rows: int) -> DataFrame:
    """Aggregate the report by region and year, with subtotals for each and a grand total.

    `max_rows` is any upper bound on the row count. It determines how many passes narrow down the
    candidate percentages before the exact medians are computed.
    """

    def grouping_key(level: str, *group_cols: str) -> Column:
        fields = (
            when(lit(name in group_cols), col(name)).alias(name)
            for name in ("region", "year")
        )
        return struct(lit(level).alias("level"), *fields)

    grouping_sets = array(
        grouping_key("region_year", "region", "year"),
        grouping_key("region", "region"),
        grouping_key("year", "year"),
        grouping_key("all"),
    )
    exploded = report.select(
        explode(grouping_sets).alias("group"),
        "country_key",
        col("fx_yoy_volatility_pct").alias("percent"),
        "gdp_growth_pct",
        "inflation_rate_pct",
    )
    # Countries are unique within a year, so only multi-year groups need the costly distinct count.
    has_year = col("group.year").isNotNull()
    n_countries = count_if(has_year) + count_distinct(
        when(~has_year, col("country_key"))
    )
    totals = exploded.groupBy("group").agg(
        count("*").alias("n_rows"),
        n_countries.alias("n_countries"),
        count_if(col("percent") > 0).alias("n_weakened"),
        avg("gdp_growth_pct").alias("mean_gdp_pct"),
        avg("inflation_rate_pct").alias("mean_inflation_pct"),
    )
    medians = compute_exact_medians(exploded, "group", "percent", max_rows)
    return totals.join(medians, "group", "left").select(
        "group.*",
        "n_rows",
        "n_countries",
        "n_weakened",
        col("median").alias("median_yoy_pct"),
        "mean_gdp_pct",
        "mean_inflation_pct",
    )


def weighted_growth(
    registry: DataFrame, quotes: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return growth and inflation per region and year, weighted by each country's GDP in USD."""
    rates = pack_rates(yearly_rates(get_daily_rates(quotes)))
    indicators = build_indicator_panel(
        releases, ["gdp", "inflation", "gdp_local"]
    ).dropna()
    joined = salted_join(
        registry, rates, ["currency_code"], "left", spread_by="ordinal"
    )
    joined = salted_join(
        joined, indicators, ["wb_code"], "inner", spread_by="ordinal", census=registry
    )

    quoted_rate = try_element_at("rates", col("year"))
    rate = when(col("currency_code") == BASE_CURRENCY, 1.0).otherwise(quoted_rate)
    weight = col("weight")
    return (
        joined.withColumn("weight", col("gdp_local") / rate)
        .filter(weight > 0)
        .groupBy("region", "year")
        .agg(
            count("*").alias("n_countries"),
            F.sum(weight).alias("gdp_usd"),
            (F.sum(weight * col("gdp")) / F.sum(weight)).alias("gdp_growth_pct"),
            (F.sum(weight * col("inflation")) / F.sum(weight)).alias(
                "inflation_rate_pct"
            ),
        )
    )
