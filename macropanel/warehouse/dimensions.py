"""Build and update the country and year dimensions, and look up their surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from macropanel.operators.latest import latest
from macropanel.operators.ordering import with_position
from macropanel.operators.skew import salted_join
from macropanel.settings import DEFAULT_SETTINGS, LoadSettings
from macropanel.sources.schemas import DIM_COUNTRIES


def build_country_dimension(
    registry: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per registry entry, with consecutive surrogate keys in registry order."""
    countries = with_position(
        registry, ["ordinal"], "country_key", settings.first_country_key
    )
    return DIM_COUNTRIES.conform(countries)


def build_year_dimension(
    spark: SparkSession, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per year in the load range, with consecutive surrogate keys."""
    return spark.range(0, len(settings.years), numPartitions=1).select(
        (col("id") + settings.first_time_key).alias("time_key"),
        (col("id") + settings.first_year).cast("int").alias("year"),
    )


def extend_year_dimension(
    years: DataFrame,
    incoming: DataFrame,
    facts: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add a dimension row for each new `year` in `incoming`, preserving existing keys.

    New keys are assigned in year order and start above the highest key in use, including keys
    referenced only by orphaned facts.
    """
    new_years = (
        incoming.select("year").dropna().distinct().join(years, "year", "left_anti")
    )
    first_key = _next_key("time_key", years, facts, settings.first_time_key)
    return years.unionByName(with_position(new_years, ["year"], "time_key", first_key))


def keys_by_name(countries: DataFrame) -> DataFrame:
    """Return the country name to key lookup used by loads. Duplicate names get the lowest key."""
    return countries.groupBy("country_name").agg(
        F.min("country_key").alias("country_key")
    )


def merge_registry(
    countries: DataFrame,
    registry: DataFrame,
    facts: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the registry into the country dimension, labelling each row with the `action` taken.

    Rows are matched on exact name, using the last registry entry per name. Existing keys are
    preserved. New keys start above the highest key in the dimension or the facts, so a new country
    cannot inherit orphaned facts.
    """
    latest_entries = latest(registry, ["country_name"], ["ordinal"])
    attributes = struct("currency_code", "region")
    registry_attributes = col("listed")
    existing = salted_join(
        countries,
        latest_entries.select("country_name", attributes.alias("listed")),
        ["country_name"],
        "left",
        spread_by="country_key",
    ).select(
        "country_key",
        "country_name",
        inline(array(coalesce(registry_attributes, attributes))),
        when(registry_attributes.isNull(), "unlisted")
        .when(registry_attributes == attributes, "unchanged")
        .otherwise("updated")
        .alias("action"),
    )

    first_key = _next_key("country_key", countries, facts, settings.first_country_key)
    new_entries = latest_entries.join(
        keys_by_name(countries), "country_name", "left_anti"
    )
    added = DIM_COUNTRIES.conform(
        with_position(new_entries, ["ordinal"], "country_key", first_key)
    )
    return existing.unionByName(added.withColumn("action", lit("added")))


def _next_key(
    key_column: str, dimension: DataFrame, facts: DataFrame, initial_key: int
) -> int:
    max_key = (
        dimension.select(key_column)
        .union(facts.select(key_column))
        .agg(F.max(key_column))
        .first()[0]
    )
    return initial_key if max_key is None else max_key + 1
