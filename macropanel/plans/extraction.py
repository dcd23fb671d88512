"""Jobs that extract data from the raw responses of the FX and indicator services."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators.latest import deduplicate_wide_rows
from macropanel.operators.skew import repartition_small_input
from macropanel.plans import output_store
from macropanel.session import temporary_tables
from macropanel.sources import fx_service, indicator_service
from macropanel.sources.inputs import read_table, read_tables
from macropanel.sources.schemas import (
    FX_OVERRIDES,
    FX_RESPONSES,
    INDICATOR_RESPONSES,
    INDICATORS,
    REGISTRY,
    STATUS_OK,
)
from macropanel.sources.tables import Table
from macropanel.warehouse import change_log, panel, series

_RATE_TABLES = (REGISTRY, FX_RESPONSES, FX_OVERRIDES)


def fx_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid archived FX responses into one row per response and day."""
    quotes = fx_service.parse_quotes(_distinct_responses(spark, data_dir, FX_RESPONSES))
    return quotes.select("response_id", "currency_code", "obs_date", "year", "fx_rate")


def indicator_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid archived indicator responses into one row per reported value."""
    responses = _distinct_responses(spark, data_dir, INDICATOR_RESPONSES)
    enriched = series.with_indicator_name(
        responses, read_table(spark, data_dir, INDICATORS), "left"
    )
    return indicator_service.parse_values(enriched).select(
        "response_id",
        "item_no",
        "wb_code",
        "indicator_code",
        "indicator",
        "year",
        "value",
    )


def fx_archive_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a change log of the quotes that each valid FX response added, restated or removed."""
    with temporary_tables(spark):
        changes = change_log.quote_changes(
            _distinct_responses(spark, data_dir, FX_RESPONSES)
        )
        return output_store(spark, output_dir).publish(
            change_log.QUOTE_CHANGES, changes
        )


def fx_annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each currency's annual rates from overrides, its latest response or the fallback."""
    registry, responses, overrides = read_tables(spark, data_dir, *_RATE_TABLES)
    return series.registry_rates(registry, series.extract_rates(responses, overrides))


def fx_last_good_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each currency's annual rates, using its last valid response if the latest failed."""
    registry, responses, overrides = read_tables(spark, data_dir, *_RATE_TABLES)
    feed_rates = series.last_good_rates(repartition_small_input(responses))
    return series.registry_rates(registry, series.with_overrides(feed_rates, overrides))


def indicator_annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the annual values of every catalogued indicator from each series' latest response."""
    latest_responses = series.latest_indicator_responses(
        read_table(spark, data_dir, INDICATOR_RESPONSES),
        read_table(spark, data_dir, INDICATORS),
    )
    return series.indicator_values(latest_responses)


def panel_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged panel, with FX rate, growth and inflation columns per country and year."""
    return panel.build_staged_panel(panel.Feeds.read(spark, data_dir))


def _distinct_responses(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    successful = read_table(spark, data_dir, table).filter(f"status = {STATUS_OK}")
    return deduplicate_wide_rows(successful, table.key)
