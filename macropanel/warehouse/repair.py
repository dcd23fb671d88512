"""Repair health audit failures: orphaned facts, duplicate names, and missing or fallback rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, try_element_at, when

from macropanel.analytics.daily import yearly_rates
from macropanel.functions.numbers import finite, positive_or_null
from macropanel.functions.series import collect_year_map, in_years
from macropanel.operators.keys import require_known_keys, require_unique_keys
from macropanel.operators.latest import latest
from macropanel.operators.skew import salted_join
from macropanel.session import materialize
from macropanel.settings import DEFAULT_SETTINGS, LoadSettings
from macropanel.sources.schemas import DIM_COUNTRIES, DIM_TIME, FACTS, MEASURES
from macropanel.sources.store import Store
from macropanel.sources.tables import Table
from macropanel.warehouse.dimensions import keys_by_name
from macropanel.warehouse.star import STAR_TABLES, Star

# Each repair appends rows tagged with its commit version, so earlier records are preserved.
FACT_QUARANTINE = Table(
    "fact_quarantine", {**FACTS.columns, "reason": "string", "repair": "bigint"}
)
MERGED_KEYS = Table(
    "merged_keys", dict.fromkeys(("source_key", "country_key", "repair"), "bigint")
)
REPAIR_LOG = Table(
    "repair_log",
    {
        **dict.fromkeys((*FACTS.key, "source_key"), "bigint"),
        "former_rate": "double",
        "rate_from_feed": "boolean",
        "repair": "bigint",
    },
)


def repair(
    warehouse: Store, daily_rates: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair the star schema in one commit and return the facts joined to this repair's log.

    Facts with an unknown key are quarantined. Country keys that share a name are merged into the
    lowest key; where their facts conflict for a year, the entire row with the lowest key is kept.
    Within the load's year range, missing, non-positive and fallback rates are backfilled with the
    yearly mean of `daily_rates`, where available.
    """
    with warehouse.transaction() as transaction:
        star = Star.of(transaction)
        commit_version = transaction.version + 1
        source_keys = star.countries.select(
            col("country_key").alias("source_key"), "country_name"
        )
        canonical_keys = keys_by_name(star.countries)
        key_map = salted_join(
            source_keys,
            canonical_keys,
            ["country_name"],
            "inner",
            spread_by="source_key",
        )
        key_map = materialize(key_map.drop("country_name"))
        countries = materialize(
            star.countries.join(canonical_keys, "country_key", "left_semi")
        )
        facts = materialize(
            _with_feed_rates(
                _merge_duplicate_facts(star, key_map), countries, daily_rates, settings
            )
        )

        repaired = Star(facts, countries, star.years)
        _validate_integrity(repaired)
        for table, df in zip(STAR_TABLES, repaired):
            transaction.replace(table, df)
        is_remapped = col("source_key") != col("country_key")
        for table, df in (
            (FACT_QUARANTINE, _removed_facts(star, facts)),
            (MERGED_KEYS, key_map.filter(is_remapped)),
            (REPAIR_LOG, facts.filter(is_remapped | col("rate_from_feed"))),
        ):
            transaction.append(table, df.withColumn("repair", lit(commit_version)))

    snapshot = warehouse.snapshot()
    repair_log = snapshot.read(REPAIR_LOG).filter(col("repair") == commit_version)
    return (
        snapshot.read(FACTS)
        .join(repair_log, list(FACTS.key), "left")
        .select(
            *FACTS.key,
            coalesce("source_key", "country_key").alias("source_key"),
            *MEASURES,
            col("rate_from_feed").eqNullSafe(True).alias("rate_from_feed"),
        )
    )


def _merge_duplicate_facts(star: Star, key_map: DataFrame) -> DataFrame:
    """Deduplicate facts by canonical key and year, recording the original key as `source_key`."""
    with_year = star.facts.join(star.calendar(), "time_key")
    remapped = with_year.withColumnRenamed("country_key", "source_key").join(
        key_map, "source_key"
    )
    return latest(
        remapped.withColumn("rank", bitwise_not("source_key")), FACTS.key, ["rank"]
    )


def _with_feed_rates(
    facts: DataFrame,
    countries: DataFrame,
    daily_rates: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    yearly_means = yearly_rates(daily_rates).filter(in_years(settings.years))
    feed_rates = yearly_means.groupBy("currency_code").agg(
        collect_year_map("fx_rate").alias("feed")
    )
    country_rates = salted_join(
        countries, feed_rates, ["currency_code"], "inner", spread_by="country_key"
    )
    needs_backfill = coalesce(
        positive_or_null("fx_rate") == settings.fallback_rate, lit(True)
    )
    backfilled_rate = when(needs_backfill, try_element_at("feed", col("year")))
    return facts.join(
        country_rates.select("country_key", "feed"), "country_key", "left"
    ).select(
        *FACTS.key,
        "source_key",
        coalesce(backfilled_rate, finite("fx_rate")).alias("fx_rate"),
        *(finite(name).alias(name) for name in MEASURES if name != "fx_rate"),
        col("fx_rate").alias("former_rate"),
        backfilled_rate.isNotNull().alias("rate_from_feed"),
    )


def _removed_facts(star: Star, repaired_facts: DataFrame) -> DataFrame:
    retained_keys = repaired_facts.select(
        col("source_key").alias("country_key"), "time_key"
    )
    removed = star.facts.join(retained_keys, list(FACTS.key), "left_anti")
    with_year = removed.join(star.calendar(), "time_key", "left")
    reason = (
        when(col("country_name").isNull(), "unknown_country")
        .when(col("year").isNull(), "unknown_time")
        .otherwise("lost_to_lower_key")
    )
    return with_year.join(star.countries, "country_key", "left").withColumn(
        "reason", reason
    )


def _validate_integrity(star: Star) -> None:
    for table, df in zip(STAR_TABLES, star):
        require_unique_keys(df, table.key, table.name)
    require_unique_keys(star.countries, ["country_name"], DIM_COUNTRIES.name)
    require_known_keys(
        star.facts, star.countries, DIM_COUNTRIES.key, DIM_COUNTRIES.name
    )
    require_known_keys(star.facts, star.calendar(), DIM_TIME.key, DIM_TIME.name)
