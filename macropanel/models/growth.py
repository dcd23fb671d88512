"""Decompose real GDP growth into trend and cycle, and into country and year effects."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    map_values,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform_values,
)

from macropanel.analytics.yearly import with_run_start
from macropanel.functions.series import collect_year_map, year_lookup
from macropanel.session import materialize

# Standard Hodrick-Prescott smoothing parameter for annual data (Ravn and Uhlig, 2002).
YEARLY_SMOOTHING = 6.25


def decompose_trend_and_cycle(
    facts: DataFrame, smoothing: float = YEARLY_SMOOTHING, min_years: int = 5
) -> DataFrame:
    """Compute Hodrick-Prescott growth trend and cycle per country and run of consecutive years."""

    @pandas_udf("array<double>")
    def compute_trend(runs: pd.Series) -> pd.Series:
        hp_matrices = {
            n: _build_hp_filter_matrix(n, smoothing) for n in runs.map(len).unique()
        }
        return runs.map(lambda values: hp_matrices[len(values)] @ values)

    observations = sort_array(collect_list(struct("year", "gdp_growth_pct")))
    runs = (
        with_run_start(facts.where(col("gdp_growth_pct").isNotNull()))
        .groupBy("country_key", "run_start")
        .agg(observations.alias("figure"))
        .where(size("figure") >= min_years)
        .withColumn("trend_pct", compute_trend("figure.gdp_growth_pct"))
    )
    exploded = runs.select(
        "country_key", "run_start", inline(arrays_zip("figure", "trend_pct"))
    )
    return exploded.select(
        "country_key",
        "figure.year",
        "run_start",
        "figure.gdp_growth_pct",
        "trend_pct",
        (col("figure.gdp_growth_pct") - col("trend_pct")).alias("cycle_pct"),
    )


def _build_hp_filter_matrix(length: int, smoothing: float) -> np.ndarray:
    """Build the matrix that maps a series of the given length to its Hodrick-Prescott trend."""
    second_diff = np.diff(np.eye(length), n=2, axis=0)
    return np.linalg.inv(np.eye(length) + smoothing * second_diff.T @ second_diff)


def fit_country_year_effects(facts: DataFrame) -> DataFrame:
    """Split growth into overall mean, country effect, year effect and residual by ridge regression.

    Given the year effects, a country's effect is the sum of its `n` partial residuals divided by
    `n + 1`. Substituting this leaves one equation per year, so one aggregation and a small linear
    system give the exact solution without iterating.
    """
    growth = col("gdp_growth_pct")
    df = facts.where(growth.isNotNull()).select("country_key", "year", growth)
    countries = materialize(
        df.groupBy("country_key").agg(collect_year_map(growth).alias("growth"))
    )
    mean, year_effects = _solve_year_effects(countries)

    lookup = year_lookup(year_effects)
    partial_residuals = transform_values(
        "growth", lambda year, value: value - mean - lookup[year]
    )
    fitted = countries.withColumn(
        "country_effect", _sum_map_values(partial_residuals) / (size("growth") + 1)
    )
    year_effect = lookup[col("year")]
    return fitted.select("*", explode("growth").alias("year", "gdp_growth_pct")).select(
        "country_key",
        "year",
        growth,
        "country_effect",
        year_effect.alias("year_effect"),
        (growth - mean - col("country_effect") - year_effect).alias("residual"),
    )


def _sum_map_values(values_by_year: Column | str) -> Column:
    return aggregate(map_values(values_by_year), lit(0.0), lambda acc, x: acc + x)


def _solve_year_effects(countries: DataFrame) -> tuple[float, dict[int, float]]:
    """Solve for the overall mean and year effects, collecting only one row and column per year."""
    years = countries.select(explode(map_keys("growth"))).distinct()
    years = sorted(year for (year,) in years.collect())
    if not years:
        return 0.0, {}
    weighted = countries.withColumns(
        {"weight": 1 / (size("growth") + 1), "total": _sum_map_values("growth")}
    )
    overlap_sql = ", ".join(
        f"sum(if(map_contains_key(growth, {year}), weight, 0))" for year in years
    )
    yearly_sums = (
        weighted.select("*", explode("growth").alias("year", "value"))
        .groupBy("year")
        .agg(
            count("*"),
            F.sum("value"),
            expr("sum(weight * total)"),
            expr(f"array({overlap_sql})"),
        )
    )
    _, counts, totals, weighted_totals, overlap = map(
        np.array, zip(*sorted(yearly_sums.collect()))
    )
    mean = totals.sum() / counts.sum()
    system_matrix = np.diag(counts) - overlap
    rhs = totals - weighted_totals - mean * system_matrix.sum(axis=1)
    effects = np.linalg.solve(system_matrix + np.eye(len(years)), rhs)
    return float(mean), dict(zip(years, effects.tolist()))
