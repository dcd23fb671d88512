"""Check the physical plan properties that the jobs rely on to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from macropanel import session
from macropanel.analytics import daily
from macropanel.operators.latest import latest
from macropanel.operators.skew import BROADCAST_LIMIT_SETTING
from macropanel.plans.catalogue import JOBS
from macropanel.sources.inputs import read_table
from macropanel.sources.schemas import FX_RESPONSES
from macropanel.warehouse import series
from tests.support import LARGE_SCALE_CONF, configured

# Expected shuffles per job when its dimensions are small enough to broadcast. Jobs that read
# responses shuffle the IDs first to avoid shuffling every response body.
EXPECTED_SHUFFLE_COUNTS = {
    "yoy_report": 2,
    "kpi_snapshot": 1,
    "yoy_year_columns": 1,
    "top_depreciations": 2,
    "fx_json_scan": 4,
    "indicator_annual_series": 2,
    "panel_align": 6,
    "fx_annual_mean": 2,
    "fx_calendar_fill": 1,
    "fx_monthly_summary": 1,
    "fx_realized_volatility": 1,
    "fx_rolling_volatility": 1,
    "fx_max_drawdown": 1,
    "fx_quote_spikes": 1,
    "indicator_panel_as_of": 1,
    "macro_index_levels": 1,
    "depreciation_streaks": 1,
    "fx_inflation_correlation": 1,
}


def explain(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def plan_of(spark, data_root):
    return lambda job, **options: explain(
        JOBS[job](spark, str(data_root / "sf0.001"), **options)
    )


def count_plan_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffle_count_and_stays_in_jvm(plan_of, job):
    plan = plan_of(job)
    assert count_plan_operators("Exchange", plan) == EXPECTED_SHUFFLE_COUNTS[job]
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    ["yoy_report", "panel_align", "stored_rate_reconciliation", "fx_gap_interpolation"],
)
def test_unbounded_tables_are_not_broadcast_above_threshold(spark, plan_of, job):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "0",
    }
    with configured(spark, no_broadcast_conf):
        plan = plan_of(job)
    assert count_plan_operators("BroadcastExchange", plan) == 1
    assert re.search(
        r"BroadcastExchange\nInput \[2\]: \[(time_key|indicator_code)#", plan
    )


def test_response_body_is_parsed_once(plan_of):
    assert plan_of("fx_annual_series").count("from_json(") == 1
    assert plan_of("fallback_overwrite_audit").count("from_json(") == 1
    assert plan_of("indicator_annual_series").count("parseJson(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(country_name,Aldora)" in plan_of("country_ledger", country="Aldora")
    assert "LessThan(published_at,2025-07-01" in plan_of("indicator_panel_as_of")
    assert "GreaterThan(fx_rate,0.0)" in plan_of("fx_monthly_summary")
    assert "body" not in plan_of("feed_outages") + plan_of("key_violations")


def test_flat_report_prunes_columns_and_release_years_before_shuffle(plan_of):
    plan = plan_of("flat_feeds_yoy_report")
    assert sorted(re.findall(r"partial_max_by\((\w+)", plan)) == ["fx_rate", "value"]
    assert re.search(
        r"indicator_obs.*\nPushedFilters: .*GreaterThanOrEqual\(year,2020\)", plan
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert count_plan_operators("WindowGroupLimit", plan_of("top_depreciations")) == 2
    assert count_plan_operators("TakeOrderedAndProject", plan_of("report_head")) == 1


@pytest.mark.parametrize("job", ["fx_json_scan", "indicator_json_scan"])
def test_archive_scans_push_down_status_filter_and_avoid_sorting(plan_of, job):
    plan = plan_of(job)
    assert plan.count("EqualTo(status,200)") == plan.count("_responses.parquet") > 0
    assert count_plan_operators("Sort", plan) == 0


def test_latest_response_ids_does_not_read_body_or_status(spark, data_root):
    responses = read_table(spark, str(data_root / "sf0.001"), FX_RESPONSES)
    assert not re.search(
        "body|status", explain(series.latest_response_ids(responses, ["currency_code"]))
    )


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS)
def test_skew_path_stays_distributed_and_in_jvm(as_at_scale, plan_of, job):
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan_of(job)
    )


def test_skewed_currencies_are_aggregated_by_day_before_window(as_at_scale, plan_of):
    plan = plan_of("fx_monthly_summary")
    assert re.search(r"hashpartitioning\(currency_code#\d+, rate_date#", plan)
    assert "partial_max_by" in plan


def test_hot_currency_date_strings_are_distributed_across_partitions(
    spark, monkeypatch
):
    quotes = spark.range(300_000).selectExpr(
        "id AS quote_id",
        "TIMESTAMP_NTZ '2024-01-01' AS published_at",
        "'HOT' AS currency_code",
        "concat('2024-01-01T', id) AS obs_date",
        "2D AS fx_rate",
    )
    captured_dfs = []
    monkeypatch.setattr(
        daily,
        "latest",
        lambda *args: captured_dfs.append(latest(*args)) or captured_dfs[0],
    )
    with configured(spark, LARGE_SCALE_CONF):
        means = daily.compute_annual_mean_rates(quotes)
        assert count_plan_operators("Window", explain(means)) == 0
        assert tuple(means.first()) == ("HOT", 2024, 2.0, 300_000, 300_000)
        partition_sizes = captured_dfs[0].groupBy(spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 110_000


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["plain", "crowded"])
def test_release_fx_reaction_shuffles_and_sorts_quotes_once(
    spark, plan_of, monkeypatch, settings
):
    plans, original_stored = [], session._stored
    monkeypatch.setattr(
        session,
        "_stored",
        lambda df, path: plans.append(explain(df)) or original_stored(df, path),
    )
    with configured(spark, settings):
        final_plan = plan_of("release_fx_reaction")
    (lookup_plan,) = (plan for plan in plans if "fx_daily.parquet" in plan)
    assert (
        lookup_plan.count("fx_daily.parquet")
        == count_plan_operators("Sort", lookup_plan)
        == 1
    )
    assert len(re.findall(r"\) Exchange\nInput .*fx_rate", lookup_plan)) == 1
    assert count_plan_operators(r"\w+Join", final_plan) == 1
