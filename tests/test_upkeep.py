"""Tests for warehouse repair and the maintenance cycle."""

import shutil
from datetime import datetime

import pytest

from macropanel.analytics.daily import get_daily_rates
from macropanel.plans import auditing, loading
from macropanel.sources.schemas import DIM_COUNTRIES, FACTS, FX_DAILY
from macropanel.sources.store import Store
from macropanel.warehouse import maintenance, repair
from macropanel.warehouse.star import STAR_TABLES, Star
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    make_df,
    stop_at_commit,
    tuples,
)


def snapshot_tables(warehouse: Store) -> list[str]:
    """Return the three star schema tables as strings so that NaN values compare equal."""
    return [repr(tuples(df)) for df in Star.of(warehouse.snapshot())]


def test_repair_is_atomic_logged_and_idempotent(spark, tmp_path):
    facts = [
        (1, 19, 1.0, 1, 1),
        (1, 20, 1.0, None, 1),
        (2, 20, 5, 5, 5),
        (2, 21, 7, 7, 7),
    ]
    orphan_facts = [(1, 99, 9, 9, 9), (9, 20, 9, 9, 9)]
    countries = [(1, "Aldora", "ALD", None), (2, "Aldora", "OLD", None)]
    years = [(19, 2019), (20, 2020), (21, 2021)]
    for table, rows in zip(STAR_TABLES, (facts + orphan_facts, countries, years)):
        append_parquet_file(tmp_path, table, rows)
    quotes = [
        (year, datetime(2026, 1, 1), "ALD", f"{year}-01-02", 3) for _, year in years
    ]
    warehouse = Store(spark, tmp_path)
    rates_df = get_daily_rates(make_df(spark, FX_DAILY, quotes))

    before_repair = snapshot_tables(warehouse)
    with pytest.raises(Stopped), stop_at_commit(1):
        repair.repair(warehouse, rates_df)
    assert snapshot_tables(warehouse) == before_repair

    assert tuples(repair.repair(warehouse, rates_df)) == [
        (1, 19, 1, 1, 1, 1, False),
        (1, 20, 1, 3, None, 1, True),
        (1, 21, 2, 7, 7, 7, False),
    ]
    after_repair = snapshot_tables(warehouse)
    repair.repair(warehouse, rates_df)
    assert snapshot_tables(warehouse) == after_repair
    assert tuples(warehouse.read(DIM_COUNTRIES)) == countries[:1]
    assert tuples(warehouse.read(repair.MERGED_KEYS)) == [(2, 1, 1)]
    log_rows = tuples(warehouse.read(repair.REPAIR_LOG))
    assert log_rows == [(1, 20, 1, 1, True, 1), (1, 21, 2, 7, False, 1)]
    assert tuples(warehouse.read(repair.FACT_QUARANTINE).drop("repair")) == [
        (*orphan_facts[0], "unknown_time"),
        (*facts[2], "lost_to_lower_key"),
        (*orphan_facts[1], "unknown_country"),
    ]


def test_interrupted_cycle_resumes_and_tables_survive_input_removal(
    spark, odd_dir, tmp_path
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "inputs")
    warehouse = Store(spark, tmp_path / "warehouse")
    with pytest.raises(Stopped), stop_at_commit(4):
        loading.warehouse_maintenance_cycle(spark, str(input_dir), warehouse.path)
    assert_matches_sql(warehouse.read(FACTS), odd_dir, "stored_facts")
    at_risk_df = auditing.fallback_overwrite_audit(
        spark, odd_dir, warehouse_dir=warehouse.path
    )

    report_df = loading.warehouse_maintenance_cycle(
        spark, str(input_dir), warehouse.path
    )
    assert_matches_sql(report_df, odd_dir, "warehouse_maintenance_cycle")
    assert (
        tuples(warehouse.read(maintenance.FALLBACK_AUDIT)) == tuples(at_risk_df) != []
    )
    health_audit_df = auditing.warehouse_health_audit(spark, warehouse.path)
    assert tuples(warehouse.read(maintenance.HEALTH_AUDIT)) == tuples(health_audit_df)

    after_first_cycle = snapshot_tables(warehouse)
    loading.warehouse_maintenance_cycle(
        spark, str(input_dir), warehouse_dir=warehouse.path
    )
    input_dir.rename(tmp_path / "moved")
    assert snapshot_tables(warehouse) == after_first_cycle
