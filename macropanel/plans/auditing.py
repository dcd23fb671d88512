"""Data quality jobs for the feeds, the staged rows and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.analytics.daily import get_daily_rates
from macropanel.plans import output_store
from macropanel.quality import audits, names, natural_keys, responses
from macropanel.sources.inputs import read_table, read_tables
from macropanel.sources.response_log import build_response_log
from macropanel.sources.schemas import (
    DIM_COUNTRIES,
    FX_DAILY,
    FX_OVERRIDES,
    FX_RESPONSES,
    INDICATOR_RESPONSES,
    REGISTRY,
    STAGED_PANEL,
)
from macropanel.warehouse import facts, load
from macropanel.warehouse.panel import Feeds
from macropanel.warehouse.star import Star


def fx_response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw FX response and report why it is accepted or rejected."""
    return responses.validate_fx_responses(read_table(spark, data_dir, FX_RESPONSES))


def indicator_response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw indicator response and report why it is accepted or rejected."""
    return responses.validate_indicator_responses(
        read_table(spark, data_dir, INDICATOR_RESPONSES)
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed requests per series and when the service recovered."""
    response_log = build_response_log(
        read_table(spark, data_dir, FX_RESPONSES),
        read_table(spark, data_dir, INDICATOR_RESPONSES),
    )
    return responses.find_outages(response_log)


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series to refetch before the next load, with the number of affected countries."""
    return responses.refetch_list(Feeds.read(spark, data_dir))


def key_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate or null keys in the lookup tables, feeds, staged rows and fact table."""
    return natural_keys.find_all_key_violations(
        spark, data_dir, warehouse_dir or data_dir
    )


def unmapped_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Quarantine staged rows that a load would skip because they have no country or year key."""
    rejected = load.quarantine_unmapped(
        output_store(spark, output_dir),
        read_table(spark, data_dir, STAGED_PANEL),
        Star.read(spark, warehouse_dir or data_dir),
    )
    return rejected.select(
        "row_id", "staged_at", "wb_code", "country_name", "year", "reason"
    )


def unmapped_name_suggestions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest the most likely country for each unmatched staged name, to help fix skipped rows."""
    countries = read_table(spark, warehouse_dir or data_dir, DIM_COUNTRIES)
    return names.suggest_names(read_table(spark, data_dir, STAGED_PANEL), countries)


def load_change_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run the upsert and report what it would insert, update, leave unchanged or erase."""
    return facts.preview_upsert(
        read_table(spark, data_dir, STAGED_PANEL),
        Star.read(spark, warehouse_dir or data_dir),
    )


def fallback_overwrite_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find valid stored rates that the next load would silently overwrite with the fallback."""
    registry, *rate_tables = read_tables(
        spark, data_dir, REGISTRY, FX_RESPONSES, FX_OVERRIDES
    )
    star = Star.read(spark, warehouse_dir or data_dir)
    return audits.fallback_overwrites(
        star, registry, audits.fallback_causes(registry, *rate_tables)
    )


def warehouse_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, empty facts, suspect rates and unused dimension rows."""
    return audits.run_health_checks(Star.read(spark, data_dir))


def stored_rate_reconciliation(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.02,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reconcile the warehouse's annual rates against the means of the daily quote feed."""
    daily_rates = get_daily_rates(read_table(spark, data_dir, FX_DAILY))
    return audits.reconcile_rates(
        Star.read(spark, warehouse_dir or data_dir), daily_rates, tolerance
    )


def override_drift(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Find manual rate overrides that have drifted from the daily feed, and the years they omit."""
    overrides, quotes = read_tables(spark, data_dir, FX_OVERRIDES, FX_DAILY)
    return audits.override_drift(overrides, get_daily_rates(quotes), tolerance)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each country's history for each measure."""
    return audits.measure_coverage(Star.read(spark, data_dir))
