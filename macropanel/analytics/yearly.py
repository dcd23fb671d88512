"""Yearly time series analyses per country. Window partitions hold at most one row per year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    first,
    lag,
    last,
    lit,
    max_by,
    min_by,
    product,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from macropanel.functions.numbers import (
    clamp,
    is_positive,
    percent_change,
    positive_or_null,
)
from macropanel.functions.series import (
    collect_year_map,
    year_window,
    lag_years,
    lead_years,
)
from macropanel.operators.grids import cross_join_distinct
from macropanel.warehouse.star import Star


def with_rate_change(facts: DataFrame) -> DataFrame:
    """Add the prior calendar year's rate and, if both rates are positive, the percent `change`."""
    lagged = facts.withColumn("earlier_rate", lag_years(positive_or_null("fx_rate")))
    return lagged.withColumn(
        "change", percent_change(positive_or_null("fx_rate"), "earlier_rate")
    )


def with_run_start(df: DataFrame) -> DataFrame:
    """Add `run_start`, the first year of each run of consecutive years (gaps and islands)."""
    is_consecutive = (lag("year").over(year_window()) + 1).eqNullSafe(col("year"))
    run_starts = df.withColumn("run_start", when(~is_consecutive, col("year")))
    return run_starts.withColumn("run_start", F.max("run_start").over(year_window()))


def interpolate_gaps(star: Star) -> DataFrame:
    """Build the full country-year grid and linearly interpolate gaps between observed rates."""
    observed = star.facts.filter(is_positive("fx_rate")).join(
        star.calendar(), "time_key"
    )
    rate_maps = observed.groupBy("country_key").agg(
        collect_year_map("fx_rate").alias("rates")
    )
    grid = cross_join_distinct(
        star.countries.join(rate_maps, "country_key", "left"), star.years, "year"
    ).select("country_key", "year", try_element_at("rates", col("year")).alias("rate"))
    point = when(col("rate").isNotNull(), struct("year", "rate"))
    preceding_window = year_window().rowsBetween(Window.unboundedPreceding, -1)
    following_window = year_window().rowsBetween(1, Window.unboundedFollowing)
    with_endpoints = grid.withColumns(
        {
            "before": last(point, ignorenulls=True).over(preceding_window),
            "after": first(point, ignorenulls=True).over(following_window),
        }
    )
    weight = (col("year") - col("before.year")) / (
        col("after.year") - col("before.year")
    )
    interpolated = (
        col("before.rate") + (col("after.rate") - col("before.rate")) * weight
    )
    method = when(col("rate").isNotNull(), "stored").when(
        interpolated.isNotNull(), "interpolated"
    )
    return with_endpoints.select(
        "country_key",
        "year",
        coalesce("rate", interpolated).alias("fx_rate"),
        method.otherwise("missing").alias("method"),
    )


def compute_index_levels(facts: DataFrame, base_year: int) -> DataFrame:
    """Compute GDP, price, and nominal and real exchange rate indices (`base_year` = 100)."""
    year = col("year")

    def build_chained_index(measure: str) -> Column:
        factor = when(year > base_year, 1 + col(measure) / 100)
        is_contiguous = count(factor).over(year_window()) == year - base_year
        return when(
            is_contiguous, 100 * coalesce(product(factor).over(year_window()), lit(1.0))
        )

    base_rate = F.max(when(year == base_year, positive_or_null("fx_rate"))).over(
        year_window()
    )
    levels = facts.filter(year >= base_year).select(
        "country_key",
        "year",
        build_chained_index("gdp_growth_pct").alias("gdp_index"),
        build_chained_index("inflation_rate_pct").alias("price_index"),
        (100 * positive_or_null("fx_rate") / base_rate).alias("fx_index"),
    )
    return levels.withColumn(
        "real_fx_index", try_divide(100 * col("fx_index"), "price_index")
    )


def depreciation_streaks(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Find streaks of at least `min_years` consecutive years of depreciation per country."""
    depreciations = with_rate_change(facts).filter(col("fx_rate") > col("earlier_rate"))
    total_change = percent_change(
        max_by("fx_rate", "year"), min_by("earlier_rate", "year")
    )
    streaks = (
        with_run_start(depreciations)
        .groupBy("country_key", col("run_start").alias("first_year"))
        .agg(
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            total_change.alias("total_change_pct"),
            avg("inflation_rate_pct").alias("mean_inflation_pct"),
        )
    )
    return streaks.filter(col("n_years") >= min_years)


def compute_inflation_correlation(facts: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Correlate rate changes with same-year and next-year inflation for each country."""

    def build_correlation_aggs(inflation_col: str, suffix: str) -> list[Column]:
        is_complete = col("change").isNotNull() & col(inflation_col).isNotNull()
        x = when(is_complete, col("change"))
        y = when(is_complete, col(inflation_col))
        is_defined = (
            (count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        )
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return [
            count(x).cast("int").alias(f"n_{suffix}"),
            when(is_defined, clamp(pearson, -1.0, 1.0)).alias(f"corr_{suffix}"),
        ]

    changes = with_rate_change(facts).withColumn(
        "next_year", lead_years("inflation_rate_pct")
    )
    return changes.groupBy("country_key").agg(
        *build_correlation_aggs("inflation_rate_pct", "same"),
        *build_correlation_aggs("next_year", "next"),
    )
