"""Routine warehouse maintenance. Steps commit separately, so a rerun completes a partial cycle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from macropanel.quality import audits
from macropanel.reports.yoy import build_report_rows
from macropanel.session import temporary_tables
from macropanel.settings import DEFAULT_SETTINGS, LoadSettings
from macropanel.sources.schemas import FACTS, REPORT
from macropanel.sources.store import Snapshot, Store
from macropanel.sources.tables import Table
from macropanel.warehouse import load
from macropanel.warehouse.panel import Feeds
from macropanel.warehouse.star import Star

FALLBACK_AUDIT = Table(
    "fallback_overwrite_audit",
    {
        "ordinal": "bigint",
        "year": "int",
        "country_key": "bigint",
        "currency_code": "string",
        "cause": "string",
        "stored_rate": "double",
    },
)
HEALTH_AUDIT = Table(
    "warehouse_health_audit",
    {"check_name": "string", "n_checked": "bigint", "n_failed": "bigint"},
)


def run_maintenance_cycle(
    warehouse: Store, feeds: Feeds, settings: LoadSettings = DEFAULT_SETTINGS
) -> None:
    """Sync countries, write `FALLBACK_AUDIT`, refresh the facts, then write `HEALTH_AUDIT`."""
    with temporary_tables(warehouse.spark):
        load.sync_countries(warehouse, feeds.registry, settings)

    causes = audits.fallback_causes(feeds.registry, feeds.fx_responses, feeds.overrides)
    synced_star = Star.of(warehouse.snapshot())
    pending_overwrites = audits.fallback_overwrites(
        synced_star, feeds.registry, causes, settings
    )
    warehouse.publish(FALLBACK_AUDIT, pending_overwrites)

    load.refresh(warehouse, feeds, settings, record_keys=True)
    warehouse.publish(
        HEALTH_AUDIT, audits.run_health_checks(Star.of(warehouse.snapshot()), settings)
    )


def cycle_report(snapshot: Snapshot, facts_before: DataFrame) -> DataFrame:
    """Build the post-maintenance report, with country attributes and a `fact_action` per row.

    The action is `inserted` if the row is not in `facts_before`, `replaced` if the refresh upserted
    it, and `kept` otherwise.
    """
    report = build_report_rows(Star.of(snapshot), "currency_code", "time_key")
    keys_by_flag = {
        "stored": facts_before,
        "delivered": snapshot.read(load.REFRESHED_KEYS),
    }
    for flag, keys in keys_by_flag.items():
        report = report.join(
            keys.select(*FACTS.key, lit(True).alias(flag)), list(FACTS.key), "left"
        )
    action = when(col("stored").isNull(), "inserted").when(col("delivered"), "replaced")
    return report.select(
        "country_key",
        *REPORT.columns,
        "currency_code",
        "region",
        action.otherwise("kept").alias("fact_action"),
    )
