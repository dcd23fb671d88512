"""Incrementally update the year-over-year report as staged rows arrive."""

from pyspark.sql import DataFrame

from macropanel.operators.latest import latest
from macropanel.reports.yoy import build_report_rows
from macropanel.sources.schemas import FACTS, REPORT, STAGED_PANEL, STAGING_ORDER
from macropanel.sources.store import Store, Transaction
from macropanel.sources.tables import Table, by_bucket
from macropanel.streaming.runner import matching, newer_than, run_stream
from macropanel.warehouse.facts import STAGED_KEY, to_facts, drop_null_years
from macropanel.warehouse.star import Star

# The latest applied row per country name and year, tracked so older rows cannot overwrite it.
APPLIED_ROWS = Table(
    "applied_rows", STAGED_PANEL.columns, STAGED_KEY, by_bucket("country_name")
)

LIVE_REPORT = Table(
    "live_report",
    {"country_key": "bigint", **REPORT.columns},
    key=("country_key", "year"),
    partition=by_bucket("country_key"),
)


def maintain_report(
    staged: DataFrame, warehouse: Store, interval: str | None = None
) -> None:
    """Upsert a stream of staged rows into the warehouse and keep `LIVE_REPORT` in sync.

    A revised rate also affects the next row, so each batch fully recomputes the affected countries.
    """
    run_stream(staged, warehouse, _apply_batch, interval)


def _apply_batch(transaction: Transaction, batch: DataFrame) -> None:
    latest_df = latest(drop_null_years(batch), STAGED_KEY, STAGING_ORDER)
    updates_df = newer_than(latest_df, transaction, APPLIED_ROWS, STAGING_ORDER)
    applied_df = transaction.upsert(APPLIED_ROWS, updates_df)
    transaction.upsert(FACTS, to_facts(applied_df, Star.of(transaction)))

    star = Star.of(transaction)
    if transaction.has(LIVE_REPORT):
        countries = matching(star.countries, applied_df, "country_name")
        star = Star(transaction.read(FACTS, beside=countries), countries, star.years)
    transaction.upsert(LIVE_REPORT, build_report_rows(star))
