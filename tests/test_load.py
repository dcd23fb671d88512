"""Tests for warehouse loading. All response bodies are synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth

from macropanel.operators.keys import KeyViolationError, require_unique_keys
from macropanel.plans import loading, get_or_copy_warehouse
from macropanel.session import new_scratch_path
from macropanel.settings import LoadSettings
from macropanel.sources.inputs import read_table
from macropanel.sources.schemas import (
    DIM_COUNTRIES,
    DIM_TIME,
    FACTS,
    REGISTRY,
    STAGED_PANEL,
)
from macropanel.sources.store import Store
from macropanel.warehouse import backlog, facts, load
from macropanel.warehouse.panel import FEED_TABLES, Feeds
from macropanel.warehouse.star import STAR_TABLES, Star
from tests.support import Stopped, assert_matches_sql, make_df, stop_at_commit, tuples

MONDAY = datetime(2026, 11, 2)
TUESDAY = datetime(2026, 11, 3)
TWO_YEAR_SETTINGS = LoadSettings(first_year=2020, last_year=2021)
ALDORA = (5, "Aldora", "North", "ALD", "WA")


def build_fx_response_body(**rates: float | None) -> str:
    days = {
        day.removeprefix("d").replace("_", "-"): {"ALD": rate}
        for day, rate in rates.items()
    }
    return json.dumps({"rates": days})


VALID_FX_RESPONSE = (
    1,
    MONDAY,
    "ALD",
    200,
    build_fx_response_body(d2019_1=9, d2020_1=1, d2020_2=2, d2020_3=None, d2021_1=4),
)
VALID_GROWTH_RESPONSE = (
    1,
    MONDAY,
    "WA",
    "G",
    200,
    '[{}, [{"date": "2021", "value": 3}]]',
)


def build_feeds(
    spark,
    registry=(ALDORA,),
    overrides=(),
    fx=(VALID_FX_RESPONSE,),
    indicators=(VALID_GROWTH_RESPONSE,),
):
    feed_rows = (
        registry,
        [("G", "gdp"), ("I", "inflation")],
        overrides,
        fx,
        indicators,
    )
    return Feeds(
        *(make_df(spark, table, rows) for table, rows in zip(FEED_TABLES, feed_rows))
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


EXPECTED_FACT_ROWS = [(100, 200, 1.5, None, None), (100, 201, 4.0, 3.0, None)]


def test_load_is_idempotent(spark, warehouse):
    for _ in range(2):
        load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
        assert tuples(warehouse.read(FACTS)) == EXPECTED_FACT_ROWS
    assert tuples(warehouse.read(DIM_TIME)) == [(200, 2020), (201, 2021)]


def test_load_cleans_up_intermediate_tables(spark, warehouse):
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
    assert set(scratch_dir.iterdir()) == paths_before


def test_override_replaces_entire_series(spark, warehouse):
    load.load(
        warehouse, build_feeds(spark, overrides=[("ALD", 2020, 7.0)]), TWO_YEAR_SETTINGS
    )
    assert tuples(warehouse.read(FACTS)) == [
        (100, 200, 7.0, None, None),
        (100, 201, None, 3.0, None),
    ]


def test_failed_latest_response_applies_fallback_rate_and_nulls_indicators(
    spark, warehouse
):
    load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
    outage_feeds = build_feeds(
        spark,
        fx=[VALID_FX_RESPONSE, (0, TUESDAY, "ALD", 503, VALID_FX_RESPONSE[-1])],
        indicators=[VALID_GROWTH_RESPONSE, (2, MONDAY, "WA", "G", None, None)],
    )
    load.load(warehouse, outage_feeds, TWO_YEAR_SETTINGS)
    assert tuples(warehouse.read(FACTS)) == [
        (100, 200, 1.0, None, None),
        (100, 201, 1.0, None, None),
    ]


def test_dimensions_are_seeded_once(spark, warehouse):
    load.initialise(warehouse, build_feeds(spark, registry=[]).registry)
    load.initialise(warehouse, build_feeds(spark).registry)
    version = warehouse.latest_version()
    load.initialise(
        warehouse,
        build_feeds(spark, registry=[(1, "Newer", None, "NEW", "WN")]).registry,
    )
    assert warehouse.latest_version() == version
    assert tuples(warehouse.read(DIM_COUNTRIES)) == [(100, "Aldora", "ALD", "North")]
    assert warehouse.read(DIM_TIME).count() == 7
    assert warehouse.snapshot().has(FACTS) and warehouse.read(FACTS).isEmpty()


@pytest.mark.parametrize("commit_no", [1, 2])
def test_crashed_load_commits_no_facts_and_recovers_on_rerun(
    spark, warehouse, commit_no
):
    with pytest.raises(Stopped), stop_at_commit(commit_no):
        load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
    assert warehouse.read(FACTS).isEmpty()
    assert warehouse.read(DIM_COUNTRIES).isEmpty() == warehouse.read(DIM_TIME).isEmpty()
    load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
    assert tuples(warehouse.read(FACTS)) == EXPECTED_FACT_ROWS


def test_duplicate_key_aborts_write(spark, warehouse):
    load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
    warehouse.publish(DIM_TIME, make_df(spark, DIM_TIME, [(200, 2020), (200, 2021)]))
    with pytest.raises(KeyViolationError, match="'time_key': 200"):
        load.load(warehouse, build_feeds(spark), TWO_YEAR_SETTINGS)
    assert tuples(warehouse.read(FACTS)) == EXPECTED_FACT_ROWS


def test_null_key_raises_key_violation(spark):
    with pytest.raises(KeyViolationError):
        require_unique_keys(
            make_df(spark, FACTS, [(1, None, 1.0, 1.0, 1.0)]), FACTS.key, FACTS.name
        )


def test_upsert_overwrites_measures_that_guarded_merge_preserves(spark, warehouse):
    star = Star(
        make_df(spark, FACTS, [(1, 10, 5.0, 2.0, 3.0)]),
        make_df(
            spark,
            DIM_COUNTRIES,
            [(1, "Aldora", "ALD", None), (2, "Aldora", "ALD", None)],
        ),
        make_df(spark, DIM_TIME, [(10, 2020), (11, 2021)]),
    )
    rows = [
        (n, MONDAY, "WA", "Aldora", 2020 + n, 1.0, math.nan, 9.0, "fallback")
        for n in (0, 1)
    ]
    staged = make_df(spark, STAGED_PANEL, rows)
    new_fact = (1, 11, 1.0, None, 9.0)
    for table, df in zip(STAR_TABLES, star):
        warehouse.publish(table, df)
    load.upsert_staged(warehouse, staged)
    assert tuples(warehouse.read(FACTS)) == [(1, 10, 1.0, None, 9.0), new_fact]
    assert tuples(facts.merge_valid_measures(staged, star)) == [
        (1, 10, 5.0, 2.0, 9.0),
        new_fact,
    ]


@pytest.mark.parametrize(
    "job", [loading.warehouse_refresh, loading.fact_upsert, loading.fact_upsert_guarded]
)
def test_crash_preserves_existing_facts_and_reruns_are_idempotent(
    spark, odd_dir, warehouse, job
):
    with pytest.raises(Stopped), stop_at_commit(2):
        job(spark, odd_dir, warehouse.path)
    assert_matches_sql(warehouse.read(FACTS), odd_dir, "stored_facts")
    for _ in range(2):
        assert_matches_sql(job(spark, odd_dir, warehouse.path), odd_dir, job.__name__)


def test_country_sync_is_idempotent(spark, odd_dir, warehouse):
    first_sync = loading.dim_country_sync(spark, odd_dir, warehouse.path)
    assert tuples(warehouse.read(DIM_COUNTRIES)) == tuples(first_sync.drop("action"))
    second_sync = load.sync_countries(warehouse, read_table(spark, odd_dir, REGISTRY))
    assert tuples(second_sync.select("action").distinct()) == [
        ("unchanged",),
        ("unlisted",),
    ]
    assert tuples(warehouse.read(DIM_COUNTRIES)) == tuples(first_sync.drop("action"))


def test_staged_rows_are_either_quarantined_intact_or_loadable(
    spark, odd_dir, warehouse
):
    staged = read_table(spark, odd_dir, STAGED_PANEL)
    star = Star.read(spark, odd_dir)
    load.quarantine_unmapped(warehouse, staged, star)
    rejected = warehouse.read(load.QUARANTINE).drop("reason")
    loadable = STAGED_PANEL.conform(facts.resolve_keys(staged.distinct(), star))
    assert rejected.union(loadable).exceptAll(staged.distinct()).isEmpty()
    assert rejected.count() + loadable.count() == staged.distinct().count()


@pytest.mark.parametrize(("runs_per_commit", "commit_no"), [(1, 4), (2, 2)])
def test_resumed_run_log_is_independent_of_crash_point(
    spark, odd_dir, tmp_path, runs_per_commit, commit_no
):
    warehouse = get_or_copy_warehouse(spark, odd_dir, str(tmp_path))
    staged = read_table(spark, odd_dir, STAGED_PANEL)
    with pytest.raises(Stopped), stop_at_commit(commit_no):
        backlog.apply_pending_runs(warehouse, staged, runs_per_commit=runs_per_commit)
    committed_runs = warehouse.read(backlog.RUN_LOG).orderBy("staged_at").collect()
    assert len(committed_runs) == (commit_no - 1) * runs_per_commit
    assert committed_runs[-1]["fact_rows"] == warehouse.read(FACTS).count()

    assert backlog.apply_pending_runs(warehouse, staged) == 5 - len(committed_runs)
    assert backlog.apply_pending_runs(warehouse, staged) == 0
    assert_matches_sql(warehouse.read(backlog.RUN_LOG), odd_dir, "staged_runs_resume")
    assert_matches_sql(warehouse.read(FACTS), odd_dir, "fact_upsert")


def test_late_arriving_run_does_not_overwrite_newer_runs(spark, odd_dir, tmp_path):
    warehouse = get_or_copy_warehouse(spark, odd_dir, str(tmp_path))
    staged = read_table(spark, odd_dir, STAGED_PANEL)
    backlog.apply_pending_runs(warehouse, staged.filter(dayofmonth("staged_at") != 2))
    assert backlog.apply_pending_runs(warehouse, staged) == 1
    assert_matches_sql(warehouse.read(FACTS), odd_dir, "fact_upsert")
