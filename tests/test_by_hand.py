"""Test job edge cases on small synthetic inputs against hand-calculated results."""

import json
import math
from datetime import date, datetime

import pytest

from macropanel.plans.catalogue import JOBS
from tests.support import (
    LARGE_SCALE_CONF,
    INPUT_TABLES,
    append_parquet_file,
    configured,
    tuples,
)

NAN, LN2 = math.nan, math.log(2)
YEARS = [(year - 2000, year) for year in range(2018, 2027)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **rows_by_table: list[tuple]) -> list[tuple]:
        for table in INPUT_TABLES:
            append_parquet_file(tmp_path, table, rows_by_table.get(table.name, []))
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in tuples(JOBS[job_name](spark, str(tmp_path)))
        ]

    return run_job


def jan_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def jan_date(day: int) -> date:
    return date(2024, 1, day)


def make_quotes(*dated_rates: tuple, code: str = "A", first_id: int = 0) -> list[tuple]:
    """Build quotes from (date, rate) pairs, treating an integer date as a day in January 2024.

    All quotes share a publication timestamp, so later entries take precedence by ID.
    """
    return [
        (
            quote_id,
            jan_timestamp(1),
            code,
            str(jan_date(day)) if isinstance(day, int) else day,
            rate,
        )
        for quote_id, (day, rate) in enumerate(dated_rates, first_id)
    ]


def make_star_schema(
    *facts: tuple, names: str = "N", regions: tuple = (None, None, None)
) -> dict:
    """Build a star schema with one country per letter of `names` and surrogate keys from 1."""
    countries = [
        (key, name, "A", regions[key - 1]) for key, name in enumerate(names, 1)
    ]
    return {
        "fact_macro_indicators": facts,
        "dim_countries": countries,
        "dim_time": YEARS,
    }


def make_staged_row(
    row_id: int, name: str, year: int | None, *measures: float | None
) -> tuple:
    return row_id, jan_timestamp(1), "W", name, year, *(measures or (1, 1, 1)), "feed"


def test_annual_mean_accepts_any_year_prefix_and_lets_nan_supersede_rate(run):
    quotes = make_quotes(
        (1, 9), (1, NAN), (2, -1), ("2024-02-30", 4), ("04-03-2021", 0), ("n/a", 1)
    )
    assert run(
        "fx_annual_mean", fx_daily=quotes + quotes + make_quotes((None, 1), first_id=9)
    ) == [
        ("A", 4, 0, 1, 1),
        ("A", 2024, 1.5, 3, 2),
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["plain", "crowded"])
def test_flat_report_handles_null_keys_missing_dates_and_duplicates(
    spark, run, settings
):
    quotes = (
        make_quotes(("2023-05-05", 2), (1, 9), (1, 2), (2, 4), (None, 99), ("", 99)) * 2
    )
    quotes += [
        (20, None, "A", str(jan_date(2)), 99),
        (None, jan_timestamp(1), "A", str(jan_date(2)), 99),
    ]
    quotes += make_quotes((1, 7), (1, 8), code=None) + make_quotes(
        ("1999-01-01", 5), code="OLD"
    )
    registry = [
        (1, "N", None, "A", "W"),
        (2, "M", None, "OLD", "W"),
        (3, "L", None, None, None),
    ]
    observations = [
        (jan_timestamp(1), 2019, 9),
        (jan_timestamp(2), 2024, 5),
        (None, 2024, 9),
        (jan_timestamp(3), 2024, None),
    ]
    releases = [
        (n, ts, "W", "gdp", year, value)
        for n, (ts, year, value) in enumerate(observations)
    ]
    releases += [
        (8, jan_timestamp(1), None, "gdp", 2024, 9),
        (9, jan_timestamp(1), "W", "gdp", None, 9),
    ]
    tables = {"fx_daily": quotes, "registry": registry, "indicator_obs": releases * 2}
    with configured(spark, settings):
        report = run("flat_feeds_yoy_report", **tables)
        means = run("fx_annual_mean")
    assert [(*row[1:5], row[6]) for row in report] == [
        ("N", 2023, 2, None, None),
        ("N", 2024, 3, 1, 5),
        ("M", 2024, None, None, 5),
        *(
            ("L", year, 1, 0 if year > 2020 else None, None)
            for year in range(2020, 2027)
        ),
    ]
    assert means == [
        (None, 2024, 8, 1, 1),
        ("A", 2023, 2, 1, 1),
        ("A", 2024, 3, 2, 2),
        ("OLD", 1999, 5, 1, 1),
    ]


def test_calendar_forward_fills_up_to_last_valid_date(run):
    assert run(
        "fx_calendar_fill",
        fx_daily=make_quotes((1, 2), (1, 0), (2, NAN), (3, 5), (4, -1)),
    ) == [
        ("A", jan_date(1), 2, 0),
        ("A", jan_date(2), 2, 1),
        ("A", jan_date(3), 5, 0),
    ]


def test_monthly_yoy_change_requires_same_month_in_prior_year(run):
    quotes = make_quotes(
        ("2023-01-31", 2), (31, 3), (2, 100), (2, 8), (1, 1), ("2024-02-01", 7)
    )
    assert run("fx_monthly_summary", fx_daily=quotes)[1:] == [
        ("A", jan_date(1), 3, 1, 8, 1, 3, 4, 50),
        ("A", date(2024, 2, 1), 1, 7, 7, 7, 7, 7, None),
    ]


def test_cross_rates_use_non_usd_base_with_seven_day_lookback(run):
    registry = [
        (n, "N", None, code, "W") for n, code in enumerate(["USD", "USD", "C", "B"])
    ]
    quotes = make_quotes((1, 99), (2, 4), (9, 8), (10, 99)) + make_quotes(
        (2, 2), code="B", first_id=9
    )
    assert run("fx_cross_rates", registry=registry, fx_daily=quotes) == [
        ("A", 2024, "B", 2, 3),
        ("B", 2024, "B", 1, 1),
    ]


def test_realized_volatility_assigns_returns_to_their_end_year(run):
    quotes = make_quotes(("2023-12-29", 4), (2, 1), (3, 2))
    assert run("fx_realized_volatility", fx_daily=quotes) == [
        ("A", 2024, 2, 5, 100 * math.sqrt(365) * LN2, 2 * LN2)
    ]


def test_rolling_volatility_excludes_returns_outside_thirty_day_window(run):
    quotes = make_quotes(("2023-12-31", 1), (1, 2), (30, 2), (31, 2))
    assert run("fx_rolling_volatility", fx_daily=quotes) == [
        ("A", date(2023, 12, 31), 1, 1, 1, 1, 1, None),
        ("A", jan_date(1), 2, 2, 1.5, 1, 2, 100 * math.sqrt(365) * LN2),
        ("A", jan_date(30), 2, 2, 2, 2, 2, 100 * math.sqrt(365 / 30) * LN2),
        ("A", jan_date(31), 2, 2, 2, 2, 2, 0),
    ]


def test_max_drawdown_picks_earliest_tie_and_recovers_at_equal_rate(run):
    quotes = make_quotes(*enumerate([1, 1, 4, 1, 4], 1)) + make_quotes(
        (1, 3), (2, 2), code="B", first_id=9
    )
    assert run("fx_max_drawdown", fx_daily=quotes) == [
        ("A", jan_date(1), jan_date(3), 1, 4, 75, jan_date(4)),
        ("B", jan_date(1), jan_date(1), 3, 3, 0, None),
    ]


def test_spike_requires_five_rates_and_over_threefold_deviation_from_median(run):
    quotes = make_quotes(*enumerate([2, 2, 4, 9, 9.3, 0.9], 1))
    quotes += make_quotes(*enumerate([1, 1, 1, 99], 1), code="B", first_id=9)
    assert run("fx_quote_spikes", fx_daily=quotes) == [
        ("A", jan_date(5), 4, 9.3, 3, 3.1),
        ("A", jan_date(6), 5, 0.9, 3, 0.3),
    ]


def test_outage_ends_on_any_successful_request(run):
    attempts = [(7, 1, None), (7, 1, None), (3, 2, 503), (4, 2, 200), (5, 2, 404)]
    responses = [
        (response_id, jan_timestamp(day), "A", status, None)
        for response_id, day, status in attempts
    ]
    assert run("feed_outages", fx_responses=responses) == [
        ("fx", 5, "A", None, jan_timestamp(2), jan_timestamp(2), 1, None),
        ("fx", 7, "A", None, jan_timestamp(1), jan_timestamp(2), 2, jan_timestamp(2)),
    ]


def test_fact_history_creates_new_version_when_values_revert(run):
    loads = [(1, 9, 1), (1, 1, None), (2, 1, NAN), (4, 2, None), (5, 1, None)]
    staged = [
        (row_id, jan_timestamp(day), "W", "N", 2020, rate, gdp, 0, "feed")
        for row_id, (day, rate, gdp) in enumerate(loads)
    ]
    assert run("fact_history", staged_panel=staged) == [
        ("N", 2020, 1, 1, None, 0, jan_timestamp(1), jan_timestamp(4), 2),
        ("N", 2020, 2, 2, None, 0, jan_timestamp(4), jan_timestamp(5), 1),
        ("N", 2020, 3, 1, None, 0, jan_timestamp(5), None, 1),
    ]


def test_revisions_can_net_to_zero_and_exclude_unchanged_values(run):
    values = [
        (jan_timestamp(1, 23), 2),
        (jan_timestamp(2), 5),
        (jan_timestamp(3), NAN),
        (jan_timestamp(4), 2),
        (jan_timestamp(9), 2),
    ]
    releases = [
        (n, ts, "W", "gdp", 2020, value) for n, (ts, value) in enumerate(values)
    ]
    unrevised = [(n, jan_timestamp(n), "W", "GDP", 2020, 1) for n in (8, 9)]
    assert run("indicator_revisions", indicator_obs=releases * 2 + unrevised) == [
        ("W", "gdp", 2020, 4, 2, 2, 2, 0, 3, 3)
    ]


def test_chained_index_breaks_at_missing_year(run):
    facts = [
        (1, 19, 1, 1, 1),
        (1, 20, 2, None, 7),
        (1, 21, 3, 10, 50),
        (1, 22, 0, -200, -100),
    ]
    assert run("macro_index_levels", **make_star_schema(*facts, (1, 24, 4, 1, 1))) == [
        (1, 2020, 100, 100, 100, 100),
        (1, 2021, 110, 150, 150, 100),
        (1, 2022, -110, 0, None, None),
        (1, 2024, None, None, 200, None),
    ]


def test_coverage_treats_zero_as_present_and_counts_only_interior_gaps(run):
    facts = [(1, 18, 0, None, None), (1, 19, NAN, 1, None), (1, 20, 1, None, None)]
    facts += [(1, 24, 1, None, math.inf), (1, 99, 1, 1, 1)]
    assert run("panel_coverage", **make_star_schema(*facts)) == [
        (1, "fx_rate", 3, 2018, 2024, 2, 3),
        (1, "gdp_growth_pct", 1, 2019, 2019, 0, 0),
        (1, "inflation_rate_pct", 0, None, None, None, None),
    ]


def test_regional_growth_is_weighted_by_positive_usd_gdp(run):
    entries = [
        ("USD", 100, 1, 8),
        ("A", 600, 5, 4),
        ("A", -1, 9, 9),
        ("NOT QUOTED", 9, 9, 9),
    ]
    registry = [(n, "N", None, entry[0], f"W{n}") for n, entry in enumerate(entries)]
    releases = [
        (3 * n + i, jan_timestamp(1), f"W{n}", name, 2024, entry[i])
        for n, entry in enumerate(entries)
        for i, name in enumerate(["gdp_local", "gdp", "inflation"], 1)
    ]
    tables = {
        "registry": registry,
        "indicator_obs": releases,
        "fx_daily": make_quotes((1, 1), (2, 3)),
    }
    assert run("region_weighted_growth", **tables) == [(None, 2024, 2, 400, 4, 5)]


def test_override_drift_distinguishes_empty_from_missing_override(run):
    rates = {2019: 1, 2020: 101, 2021: 103, 2022: None, 2023: NAN}
    quotes = make_quotes(*((f"{year}-01-01", 100) for year in range(2020, 2025)))
    overrides = [("A", *row) for row in rates.items()]
    result = run("override_drift", fx_overrides=overrides, fx_daily=quotes)
    expected = [
        "no_feed",
        "match",
        "drifted",
        "empty_override",
        "empty_override",
        "not_overridden",
    ]
    assert [row[-1] for row in result] == expected


def test_year_dimension_preserves_existing_keys_and_skips_orphaned_fact_keys(run):
    staged = [
        make_staged_row(row_id, "N", year)
        for row_id, year in enumerate([2021, 2019, None])
    ]
    tables = {"dim_time": [(200, 2020)], "fact_macro_indicators": [(1, 205, 1, 1, 1)]}
    result = run("year_dimension", staged_panel=staged, **tables)
    assert result == [(200, 2020), (206, 2019), (207, 2021)]


def test_change_log_skips_rejected_responses_and_detects_removed_quotes(run):
    def make_response(response_id: int, day: int, **rates: float | str | None) -> tuple:
        rates_by_date = {
            f"2024-{suffix}": {"A": rate} for suffix, rate in rates.items()
        }
        return (
            response_id,
            jan_timestamp(day),
            "A",
            200,
            json.dumps({"rates": rates_by_date}),
        )

    archive = [make_response(9, 1, x=1, y=2, z=3), make_response(1, 2, x="bad")]
    archive += [make_response(2, 3, x=1, y=0)] * 2 + [make_response(3, 3, x=None, y=0)]
    result = run("fx_archive_changes", fx_responses=archive)
    assert [(row[0], row[1][-1], *row[4:]) for row in result] == [
        (2, "y", "changed", 2, 0),
        (2, "z", "removed", 3, None),
        (3, "x", "removed", 1, None),
        *((9, day, "added", None, rate) for rate, day in enumerate("xyz", 1)),
    ]


def test_fx_reaction_uses_point_in_time_rates_and_ignores_corrections_to_older_dates(
    run,
):
    publications = [
        (jan_timestamp(3, 9), 3, 2),
        (jan_timestamp(3, 10), 3, 4),
        (jan_timestamp(10, 9), 9, 3),
        (jan_timestamp(10, 9), 1, 99),
    ]
    quotes = [
        (n, ts, "A", str(jan_date(day)), rate)
        for n, (ts, day, rate) in enumerate(publications)
    ]
    releases = [
        (n, ts, "W", "gdp", 2023, 1)
        for n, ts in enumerate(
            [jan_timestamp(3, 8), jan_timestamp(3, 9), jan_timestamp(11)]
        )
    ]
    tables = {"registry": [(1, "N", None, "A", "W")], "indicator_obs": releases * 2}
    assert [
        row[7:] for row in run("release_fx_reaction", fx_daily=quotes, **tables)
    ] == [
        (None, None, jan_date(3), 4, None),
        (jan_date(3), 2, jan_date(9), 3, 50),
        (jan_date(9), 3, jan_date(9), 3, None),
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["plain", "crowded"])
def test_fx_reaction_handles_null_keys_null_timestamps_and_duplicates(
    spark, run, settings
):
    quotes = [
        (None, None, "A", str(jan_date(2)), 2),
        (1, jan_timestamp(3), "A", str(jan_date(1)), 99),
        (2, jan_timestamp(9), "A", str(jan_date(9)), 1),
        (2, jan_timestamp(9), "A", str(jan_date(9)), 3),
        (3, jan_timestamp(9), "A", None, 99),
        (4, jan_timestamp(1), None, str(jan_date(1)), 99),
    ]
    releases = [
        (1, jan_timestamp(3, 9), "W", "gdp", 2023, 1),
        (2, None, "W", "gdp", 2023, 1),
    ]
    registry = [(1, "N", None, "A", "W")] * 2 + [(2, "M", None, None, "W")]
    tables = {
        "fx_daily": quotes * 2,
        "indicator_obs": releases * 2,
        "registry": registry,
    }
    with configured(spark, settings):
        result = run("release_fx_reaction", **tables)
    assert [(*row[:2], *row[7:]) for row in result] == [
        *[(1, 1, jan_date(2), 2, jan_date(9), 3, 50)] * 2,
        *(
            (*key, None, None, None, None, None)
            for key in [(1, 2), (2, 1), (2, 1), (2, 2)]
        ),
    ]


def test_depreciation_streak_requires_three_increases_and_ends_at_unchanged_rate(run):
    yearly_values = zip(
        range(18, 25), [1, 2, 3, 4, 4, 5, 6], [99, 2, None, 4, 99, 99, 99]
    )
    facts = (
        (1, time_key, rate, None, inflation)
        for time_key, rate, inflation in yearly_values
    )
    assert run("depreciation_streaks", **make_star_schema(*facts)) == [
        (1, 2019, 2021, 3, 300, 3)
    ]


def test_interpolation_replaces_zero_rate_and_never_extrapolates(run):
    tables = make_star_schema((1, 20, 1, 0, 0), (1, 21, 0, 0, 0), (1, 23, 7, 0, 0))
    assert [row[2:] for row in run("fx_gap_interpolation", **tables)[1:7]] == [
        (None, "missing"),
        (1, "stored"),
        (3, "interpolated"),
        (5, "interpolated"),
        (7, "stored"),
        (None, "missing"),
    ]


def test_correlation_requires_five_pairs_and_nonzero_variance(run):
    yearly_values = list(zip(range(20, 26), [1, 2, 2, 4, 4, 8], [0, 1, 5, 1, 5, 1]))
    anticorrelated = [
        (1, time_key, rate, None, inflation)
        for time_key, rate, inflation in yearly_values
    ]
    constant = [(2, time_key, rate, None, 0.1) for time_key, rate, _ in yearly_values]
    assert run(
        "fx_inflation_correlation",
        **make_star_schema(*anticorrelated, *constant, names="NM"),
    ) == [
        (1, 5, -1, 4, None),
        (2, 5, None, 4, None),
    ]


def test_as_of_panel_uses_exclusive_cutoff_and_skips_missing_values(run):
    publications = [
        (jan_timestamp(1), 1),
        (jan_timestamp(1), 2),
        (jan_timestamp(2), NAN),
        (datetime(2025, 7, 1), 9),
    ]
    releases = [
        (n, ts, "W", "gdp", 2020, value) for n, (ts, value) in enumerate(publications)
    ]
    result = run("indicator_panel_as_of", indicator_obs=releases)
    assert result == [("W", 2020, 2, *[None] * 5, jan_timestamp(1))]


def test_latest_complete_kpis_accept_zero_and_reject_nan(run):
    tables = make_star_schema(
        (1, 20, 0, 0, 0), (1, 25, 1, NAN, 1), (2, 23, 1, 2, 3), names="NNM"
    )
    assert run("latest_complete_kpis", **tables) == [
        (1, "N", 2020, 0, 0, 0, 3),
        (2, "N", 2023, 1, 2, 3, 0),
        (3, "M", *[None] * 5),
    ]


def test_top_depreciations_give_ties_distinct_ranks_and_exclude_unchanged_rates(run):
    rates = {1: (2, 3), 2: (4, 6), 3: (5, 5)}
    facts = ((key, 20 + i, rates[key][i], None, None) for key in rates for i in (0, 1))
    assert run("top_depreciations", **make_star_schema(*facts, names="ZYX")) == [
        (2021, 1, 1, "Z", 3, 50, None),
        (2021, 2, 2, "Y", 6, 50, None),
    ]


def test_rollup_distinguishes_null_region_from_subtotal(run):
    facts = [
        (1, 20, 1, 1, None),
        (1, 21, 2, 3, None),
        (2, 20, 2, 8, None),
        (2, 21, 1, None, None),
    ]
    result = run(
        "region_year_rollup",
        **make_star_schema(*facts, names="NM", regions=(None, "East")),
    )
    assert result[:3] == [
        ("all", None, None, 4, 2, 1, 25, 4, None),
        ("region", None, None, 2, 1, 1, 100, 2, None),
        ("region", "East", None, 2, 1, 0, -50, 8, None),
    ]


def test_load_preview_treats_nan_as_null_and_counts_values_overwritten_by_null(run):
    staged = [
        make_staged_row(year, "N", 2000 + year, 2, NAN, None) for year in (20, 21, 22)
    ]
    tables = make_star_schema((1, 20, 2, None, NAN), (1, 21, 3, 4, None), names="NN")
    assert run("load_change_preview", staged_panel=staged, **tables) == [
        (1, 20, 20, "unchanged", 0, 0, 2, 2),
        (1, 21, 21, "update", 2, 1, 3, 2),
        (1, 22, 22, "insert", 1, 0, None, 2),
    ]


def test_rate_reconciliation_allows_two_percent_tolerance(run):
    stored_rates = enumerate([1, 98, 102, 102.1, NAN, None], 19)
    tables = make_star_schema(
        *((1, time_key, rate, 0, 0) for time_key, rate in stored_rates)
    )
    quotes = make_quotes(*((f"{year}-01-01", 100) for year in range(2019, 2024)))
    result = run("stored_rate_reconciliation", fx_daily=quotes, **tables)
    assert [row[-1] for row in result] == [
        "match",
        "match",
        "mismatch",
        "no_stored",
        "no_feed",
    ]


def test_fact_row_can_fail_multiple_health_checks(run):
    tables = make_star_schema(
        (9, 99, 1, 0, 0), (1, 20, 1, 0, 0), (1, 21, 0, 0, 0), names="NNM"
    )
    tables["fact_macro_indicators"] += ((1, 99, -math.inf, NAN, None),)
    assert run("warehouse_health_audit", **tables) == [
        ("country_without_facts", 3, 2),
        ("no_measures", 4, 1),
        ("rate_not_positive", 4, 1),
        ("shared_name", 3, 2),
        ("stand_in_rate", 4, 1),
        ("unknown_country", 4, 1),
        ("unknown_time", 4, 2),
        ("year_without_facts", 9, 7),
    ]


def test_key_violations_flag_null_keys_but_not_empty_strings(run):
    quotes = make_quotes((1, 1), (1, 2), ("", 1), (None, 1))
    assert run("key_violations", fx_daily=quotes + quotes[:1]) == [
        ("fx_daily", "A", None, None, 1, 1, True),
        ("fx_daily", "A", "2024-01-01", None, 3, 2, False),
    ]


def test_unmapped_rows_report_first_applicable_reason(run):
    keys = [("n", None), ("N ", 1999), ("N", 1999), ("N", 2020)]
    staged = [make_staged_row(row_id, *key) for row_id, key in enumerate(keys)]
    result = run(
        "unmapped_rows", staged_panel=staged * 2, **make_star_schema(names="NN")
    )
    assert [row[-1] for row in result] == [
        "null_year",
        "unknown_country",
        "unknown_year",
    ]


FAILING_FEEDS = {
    "registry": [
        (n, "N", None, code, "W") for n, code in enumerate(["A", "B", "C", "USD"])
    ],
    "fx_overrides": [("C", 2020, None)],
    "fx_responses": [
        (1, jan_timestamp(1), "A", 200, '{"rates": {"2020-01-02": {"A": 1}}}'),
        (2, jan_timestamp(1), "A", None, None),
        (3, jan_timestamp(1), "B", 200, '{"rates": {}}'),
    ],
}


def test_fallback_audit_flags_only_valid_rates_for_lowest_country_key(run):
    facts = [(1, 19, 5, 0, 0), (1, 20, 7, 0, 0), (1, 21, 1, 0, 0), (2, 20, 5, 0, 0)]
    assert run(
        "fallback_overwrite_audit",
        **FAILING_FEEDS,
        **make_star_schema(*facts, names="NN"),
    ) == [
        (0, 2020, 1, "A", "bad_status", 7),
        (1, 2020, 1, "B", "bad_body", 7),
        (3, 2020, 1, "USD", "no_response", 7),
    ]


def test_refetch_list_excludes_usd_and_overridden_currencies(run):
    indicators = [("G", "gdp"), ("U", "unemployment")]
    assert run("refetch_list", indicators=indicators, **FAILING_FEEDS) == [
        ("fx", "A", None, "bad_status", None, jan_timestamp(1), 1),
        ("fx", "B", None, "no_rates", 200, jan_timestamp(1), 1),
        ("indicator", "W", "G", "no_response", None, None, 4),
    ]


def test_country_sync_updates_all_matching_rows_and_skips_orphaned_fact_keys(run):
    registry = [
        (1, "N", "West", "B", "W"),
        (2, "n", None, "C", "W"),
        (3, "N", None, "A", "W"),
    ]
    tables = make_star_schema(
        (7, 20, 1, 1, 1), names="NNM", regions=("East", None, None)
    )
    assert run("dim_country_sync", registry=registry, **tables) == [
        (1, "N", "A", None, "updated"),
        (2, "N", "A", None, "unchanged"),
        (3, "M", "A", None, "unlisted"),
        (8, "n", "C", None, "added"),
    ]
