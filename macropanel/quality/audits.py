"""Integrity audits of the stored star schema and reconciliation against the source feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from macropanel.analytics.daily import yearly_rates
from macropanel.functions.numbers import finite, is_positive
from macropanel.functions.series import collect_year_map, in_years
from macropanel.operators.skew import salted_join
from macropanel.settings import BASE_CURRENCY, DEFAULT_SETTINGS, LoadSettings
from macropanel.sources import fx_service
from macropanel.sources.schemas import MEASURES
from macropanel.warehouse.dimensions import keys_by_name
from macropanel.warehouse.series import latest_fx_responses
from macropanel.warehouse.star import Star


def run_health_checks(
    star: Star, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run eight checks on the star schema and return the checked and failed row counts for each."""
    rate = finite("fx_rate")
    facts_with_year = star.facts.join(star.calendar(), "time_key", "left")
    facts = facts_with_year.join(star.countries, "country_key", "left")
    fact_checks = _count_check_results(
        facts,
        F.count("*"),
        unknown_country=count_if(col("currency_code").isNull()),
        unknown_time=count_if(col("year").isNull()),
        no_measures=count_if(coalesce(*map(finite, MEASURES)).isNull()),
        rate_not_positive=count_if(rate <= 0),
        stand_in_rate=count_if(
            (rate == settings.fallback_rate) & (col("currency_code") != BASE_CURRENCY)
        ),
    )

    def with_used_flag(dimension: DataFrame, key: str) -> DataFrame:
        used_keys = star.facts.select(key).distinct().withColumn("used", lit(True))
        return dimension.join(used_keys, key, "left")

    unused_count = count_if(col("used").isNull())
    name_counts = (
        with_used_flag(star.countries, "country_key")
        .groupBy("country_name")
        .agg(F.count("*").alias("n_keys"), unused_count.alias("n_unused"))
    )
    country_checks = _count_check_results(
        name_counts,
        F.sum("n_keys"),
        country_without_facts=F.sum("n_unused"),
        shared_name=F.sum(when(col("n_keys") > 1, col("n_keys"))),
    )
    year_checks = _count_check_results(
        with_used_flag(star.years, "time_key"),
        F.count("*"),
        year_without_facts=unused_count,
    )
    return reduce(DataFrame.unionByName, [fact_checks, country_checks, year_checks])


def _count_check_results(
    df: DataFrame, checked_count: Column, **failed_counts: Column
) -> DataFrame:
    """Aggregate `df` in a single pass and return one row per check, even if `df` is empty."""
    counts = {"n_checked": checked_count, **failed_counts}
    totals = df.agg(*(zeroifnull(count).alias(name) for name, count in counts.items()))
    unpivoted = totals.unpivot(
        "n_checked", list(failed_counts), "check_name", "n_failed"
    )
    return unpivoted.select("check_name", "n_checked", "n_failed")


def measure_coverage(star: Star) -> DataFrame:
    """Summarise the years covered, and the gaps between them, for each country and measure."""
    facts_with_year = star.facts.join(star.calendar(), "time_key")
    covered_years = facts_with_year.groupBy("country_key").agg(
        *(
            sort_array(collect_set(when(finite(name).isNotNull(), col("year")))).alias(
                name
            )
            for name in MEASURES
        )
    )
    coverage = star.countries.join(covered_years, "country_key", "left").unpivot(
        "country_key", list(MEASURES), "measure", "years"
    )
    years = when(size("years") > 0, col("years"))
    gaps = transform(years, lambda year, i: zeroifnull(year - get("years", i - 1) - 1))
    return coverage.withColumn("gaps", gaps).select(
        "country_key",
        "measure",
        zeroifnull(array_size("years")).alias("n_years"),
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        array_size(array_remove("gaps", 0)).alias("n_gaps"),
        array_max("gaps").alias("longest_gap"),
    )


def fallback_causes(
    registry: DataFrame, responses: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the registry currencies that would get the fallback rate, each with its `cause`."""
    assessed = fx_service.assess_responses(latest_fx_responses(responses, overrides))
    verdict = col("verdict")
    cause = when(verdict.isNull(), "no_response").when(
        verdict == "bad_status", "bad_status"
    )
    return (
        registry.select("currency_code")
        .distinct()
        .join(overrides, "currency_code", "left_anti")
        .join(assessed, "currency_code", "left")
        .filter(~verdict.eqNullSafe("accepted"))
        .select("currency_code", cause.otherwise("bad_body").alias("cause"))
    )


def fallback_overwrites(
    star: Star,
    registry: DataFrame,
    causes: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the valid stored rates that the next load would overwrite with the fallback rate."""
    loaded_years = star.calendar().filter(in_years(settings.years))
    valid_facts = star.facts.filter(
        is_positive("fx_rate") & (col("fx_rate") != settings.fallback_rate)
    )
    facts_with_name = valid_facts.join(loaded_years, "time_key").join(
        keys_by_name(star.countries), "country_key"
    )
    fallback_entries = salted_join(
        registry, causes, ["currency_code"], "inner", spread_by="ordinal"
    )
    at_risk = salted_join(
        fallback_entries,
        facts_with_name,
        ["country_name"],
        "inner",
        spread_by="ordinal",
        census=registry,
    )
    return at_risk.select(
        "ordinal",
        "year",
        "country_key",
        "currency_code",
        "cause",
        col("fx_rate").alias("stored_rate"),
    )


def reconcile_rates(
    star: Star,
    daily_rates: DataFrame,
    tolerance: float = 0.02,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each stored yearly rate with its currency's mean daily rate and add a `verdict`."""
    feed_rates = yearly_rates(daily_rates).groupBy("currency_code")
    feed_rates = feed_rates.agg(
        collect_year_map(struct("fx_rate", "n_days")).alias("feed")
    )
    countries = salted_join(
        star.countries, feed_rates, ["currency_code"], "left", spread_by="country_key"
    )
    facts = star._replace(countries=countries).joined()

    feed_entry = try_element_at("feed", col("year"))
    comparison = facts.filter(in_years(settings.years)).select(
        "country_key",
        "year",
        "currency_code",
        col("fx_rate").alias("stored_rate"),
        feed_entry["fx_rate"].alias("feed_rate"),
        zeroifnull(feed_entry["n_days"]).alias("n_days"),
    )
    ratio = col("stored_rate") / col("feed_rate")
    verdict = (
        when(col("feed_rate").isNull(), "no_feed")
        .when(col("stored_rate").isNull(), "no_stored")
        .when(ratio.between(1 - tolerance, 1 + tolerance), "match")
        .otherwise("mismatch")
    )
    return comparison.withColumns({"ratio": ratio, "verdict": verdict})


def override_drift(
    overrides: DataFrame, daily_rates: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Compare rate overrides with the daily feed they replace, by currency and year.

    A year found only in the feed is `not_overridden`, and one whose override is null or not finite
    is an `empty_override`. A load leaves both without a usable rate.
    """
    feed_rates = yearly_rates(daily_rates).withColumnRenamed("fx_rate", "feed_rate")
    feed_rates = feed_rates.join(
        overrides.select("currency_code"), "currency_code", "left_semi"
    )
    override_rates = overrides.withColumns(
        {"override_rate": finite("fx_rate"), "listed": lit(True)}
    )
    ratio = col("override_rate") / col("feed_rate")
    verdict = (
        when(col("listed").isNull(), "not_overridden")
        .when(col("override_rate").isNull(), "empty_override")
        .when(col("feed_rate").isNull(), "no_feed")
        .when(ratio.between(1 - tolerance, 1 + tolerance), "match")
        .otherwise("drifted")
    )
    return override_rates.join(feed_rates, ["currency_code", "year"], "full").select(
        "currency_code",
        "year",
        "override_rate",
        "feed_rate",
        ratio.alias("ratio"),
        verdict.alias("verdict"),
    )
