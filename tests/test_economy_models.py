"""Validate the annual indicator models against NumPy references or on held-out years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from macropanel.models import imputation, inflation, outlook
from macropanel.plans import economies
from macropanel.sources.inputs import read_table
from macropanel.sources.schemas import INDICATOR_OBS, MEASURES
from macropanel.warehouse.star import Star
from tests.support import assert_good_clusters, assert_same_rows, run_named_sql, tuples


@pytest.fixture(params=["generated", "odd"])
def folder(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def test_gdp_trend_solves_hp_filter_per_consecutive_year_run(spark, folder):
    result = (
        economies.gdp_trend_cycle(spark, folder)
        .toPandas()
        .sort_values(["country_key", "year"])
    )
    expected = run_named_sql(folder, "star").dropna(subset="gdp_growth_pct")
    expected = expected.sort_values(["country_key", "year"])
    runs = expected.groupby(
        ["country_key", expected["year"] - np.arange(len(expected))]
    )["year"]
    expected = expected.assign(run_start=runs.transform("min"))[
        runs.transform("size") >= 5
    ]
    columns = ["country_key", "year", "run_start", "gdp_growth_pct"]
    assert result[columns].to_numpy().tolist() == expected[columns].to_numpy().tolist()

    np.testing.assert_allclose(
        result["trend_pct"] + result["cycle_pct"], result["gdp_growth_pct"], atol=1e-9
    )
    for _, run in result.groupby(["country_key", "run_start"]):
        gradient = 6.25 * np.convolve(np.diff(run["trend_pct"], 2), [1, -2, 1])
        np.testing.assert_allclose(run["cycle_pct"], gradient, atol=1e-9)


def test_residuals_sum_to_country_and_year_effects(spark, folder):
    result = economies.growth_country_year_effects(spark, folder).toPandas()
    assert len(result) == run_named_sql(folder, "star")["gdp_growth_pct"].count()
    demeaned = result["country_effect"] + result["year_effect"] + result["residual"]
    np.testing.assert_allclose(
        result["gdp_growth_pct"] - demeaned, result["gdp_growth_pct"].mean()
    )
    for key, effect in [("country_key", "country_effect"), ("year", "year_effect")]:
        residual_sums = result.groupby(key)["residual"].transform("sum")
        np.testing.assert_allclose(residual_sums, result[effect], atol=1e-9)


def test_passthrough_matches_least_squares_per_region(spark, folder):
    changes = run_named_sql(folder, "yearly_changes").dropna(
        subset=["inflation_rate_pct", "earlier_inflation"]
    )
    changes = changes.query("-50 < change < 100 and fx_rate != 1 and earlier_rate != 1")
    expected = {}
    for region, group in changes.fillna({"region": "(none)"}).groupby("region"):
        if len(group) >= 20:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group["change"], group["earlier_inflation"]]
            )
            coefficients = np.linalg.lstsq(design_matrix, group["inflation_rate_pct"])[
                0
            ]
            fit_rmse = rmse(group["inflation_rate_pct"] - design_matrix @ coefficients)
            expected[region] = pytest.approx(
                (len(group), *coefficients, fit_rmse), rel=1e-9
            )
    result = economies.inflation_passthrough_fit(spark, folder).fillna(
        {"region": "(none)"}
    )
    assert expected and {row[0]: row[1:] for row in result.collect()} == expected


def test_passthrough_is_null_for_rank_deficient_regions(spark):
    rows = [
        (key, region, year, rate, value)
        for n in range(25)
        for key, region, change in [
            (n, "constant", 0.1),
            (100 + n, "collinear", n / 100),
        ]
        for year, rate, value in [
            (2020, 3.0, 2.0 * n),
            (2021, 3 * (1 + change), n % 4 + 0.5),
        ]
    ]
    schema = "country_key long, region string, year int, fx_rate double, inflation_rate_pct double"
    fitted = inflation.estimate_passthrough_by_region(
        spark.createDataFrame(rows, schema)
    )
    assert tuples(fitted) == [
        (region, 25, *[None] * 4) for region in ("collinear", "constant")
    ]


def test_inflation_forecast_beats_naive_baseline(spark, large):
    result = economies.inflation_forecast(spark, large).toPandas()
    baseline_rmse = rmse(result["actual_pct"] - result["previous_pct"])
    assert rmse(result["actual_pct"] - result["forecast_pct"]) < 0.9 * baseline_rmse


def test_inflation_forecast_is_complete_and_has_no_data_leakage(spark, odd_dir):
    facts = Star.read(spark, odd_dir).joined()
    perturbed_facts = facts.withColumns(
        {
            name: col(name) * when(col("year") >= 2023, 3).otherwise(1)
            for name in MEASURES
        }
    )
    forecast, perturbed_forecast = (
        inflation.forecast_inflation(df, range(2023, 2024)).drop("actual_pct").toArrow()
        for df in (facts, perturbed_facts)
    )
    assert_same_rows(forecast, perturbed_forecast)
    assert np.isfinite(forecast["forecast_pct"]).all()
    previous_year_facts = run_named_sql(odd_dir, "star").query("year == 2022")
    assert forecast.num_rows == previous_year_facts["inflation_rate_pct"].count()


def test_growth_imputation_beats_historical_mean_baseline(spark, large):
    result = economies.gdp_gap_imputation(spark, large).toPandas()
    historical_mean = (
        run_named_sql(large, "current_figures").query("year < 2024")["gdp"].mean()
    )
    baseline_rmse = rmse(result["actual_gdp"] - historical_mean)
    assert rmse(result["actual_gdp"] - result["estimated_gdp"]) < 0.5 * baseline_rmse


def test_growth_imputation_is_complete_and_has_no_target_leakage(spark, odd_dir):
    releases = read_table(spark, odd_dir, INDICATOR_OBS)
    masked_releases = releases.where((col("indicator") != "gdp") | (col("year") < 2024))
    estimates, masked_estimates = (
        imputation.impute_growth(df, 2024).drop("actual_gdp").toArrow()
        for df in (releases, masked_releases)
    )
    assert_same_rows(estimates, masked_estimates)
    assert np.isfinite(estimates["estimated_gdp"]).all()
    non_gdp_releases = run_named_sql(odd_dir, "releases_with_values").query(
        "year >= 2024 and indicator not in ['gdp', 'GDP']"
    )
    assert estimates.num_rows == len(
        non_gdp_releases.drop_duplicates(["wb_code", "year"])
    )


def test_approximate_peers_have_high_recall(spark, large):
    recent = run_named_sql(large, "star").query("2020 <= year <= 2024")
    profiles = recent.pivot(
        index="country_key", columns="year", values=list(MEASURES[1:])
    ).dropna()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - profiles.to_numpy(), axis=2
    )

    result = economies.approx_peer_economies(spark, large).toPandas()
    idx, peer_idx = (
        profiles.index.get_indexer(result[name]) for name in ("country_key", "peer_key")
    )
    assert len(result) == 5 * len(profiles)
    np.testing.assert_allclose(result["distance"], distances[idx, peer_idx])
    assert (
        result["distance"] <= np.sort(distances, axis=1)[idx, 5] + 1e-9
    ).mean() > 0.98


def test_clustering_uses_exact_medians(spark, folder):
    changes = run_named_sql(folder, "yearly_changes")
    by_country = changes.groupby("country_key")[[*MEASURES[1:], "change"]]
    medians = by_country.median()[by_country.count().min(axis=1) >= 3]
    result = economies.economy_clusters(spark, folder).orderBy("country_key").toPandas()
    assert result["country_key"].tolist() == medians.index.tolist()
    np.testing.assert_allclose(result.iloc[:, 1:4], medians)
    assert_good_clusters(medians.to_numpy(), result["cluster"].to_numpy())


def test_outlook_backtest_beats_naive_baseline_with_calibrated_intervals(spark, large):
    facts = Star.read(spark, large).joined()
    train_dfs = (facts.where(col("year") <= origin) for origin in range(2017, 2024))
    result = pd.concat(
        [outlook.forecast_outlook(df).toPandas() for df in train_dfs], ignore_index=True
    )
    panel = run_named_sql(large, "star").set_index(["country_key", "year"])
    panel["fx_rate"] = panel["fx_rate"].where(
        (panel["fx_rate"] > 0) & (panel["fx_rate"] != 1)
    )

    def get_actuals(name: str, years: pd.Series) -> pd.Series:
        return (
            panel[name]
            .reindex(zip(result["country_key"], years))
            .reset_index(drop=True)
        )

    for name in MEASURES:
        actual, naive = get_actuals(name, result["year"]), get_actuals(
            name, result["year"] - result["horizon"]
        )
        eval_mask = actual.notna() & naive.notna()
        scale = np.log if name == "fx_rate" else np.positive
        errors, naive_errors = (
            (scale(actual) - scale(pred))[eval_mask] for pred in (result[name], naive)
        )
        assert rmse(errors) < rmse(naive_errors), name
        covered = actual.between(result[f"{name}_low"], result[f"{name}_high"])
        coverage = (
            covered[actual.notna() & result[name].notna()]
            .groupby(result["horizon"])
            .mean()
        )
        assert coverage.between(0.7, 0.9).all(), (name, coverage)


def test_outlook_forecasts_three_years_per_country_within_prediction_intervals(
    spark, odd_dir
):
    result = economies.macro_outlook_forecast(spark, odd_dir).toPandas()
    panel = run_named_sql(odd_dir, "star").dropna(subset=list(MEASURES), how="all")
    keys = sorted(set(panel["country_key"]))
    origin = panel["year"].max()
    expected = [
        (key, origin + horizon, horizon) for key in keys for horizon in (1, 2, 3)
    ]
    assert (
        sorted(result[["country_key", "year", "horizon"]].itertuples(index=False))
        == expected
    )
    assert np.isfinite(result).all(axis=None)
    for name in MEASURES:
        assert result[name].between(result[f"{name}_low"], result[f"{name}_high"]).all()
    result["width"] = result["gdp_growth_pct_high"] - result["gdp_growth_pct_low"]
    assert (
        result.sort_values("year").groupby("country_key")["width"].diff().min() > -1e-9
    )
