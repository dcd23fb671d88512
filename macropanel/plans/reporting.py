"""Warehouse reporting jobs. `data_dir` may also be the output directory of a load job."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans import get_or_copy_warehouse
from macropanel.reports import ledger, matrix, overview, regions, yoy
from macropanel.session import new_scratch_path
from macropanel.settings import DEFAULT_SETTINGS, OVERVIEW_YEAR
from macropanel.sources import csv_extract
from macropanel.sources.inputs import read_table, read_tables
from macropanel.sources.schemas import (
    FX_DAILY,
    FX_OVERRIDES,
    INDICATOR_OBS,
    REGISTRY,
    STAGED_PANEL,
)
from macropanel.warehouse import load
from macropanel.warehouse.star import Star


def yoy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly rate, change from the previous row, GDP growth and inflation."""
    return yoy.sorted_report(yoy.build_report_rows(Star.read(spark, data_dir)))


def flat_feeds_yoy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the YoY report from daily quotes and indicator releases, bypassing the warehouse."""
    tables = (REGISTRY, FX_DAILY, FX_OVERRIDES, INDICATOR_OBS)
    return yoy.report_from_flat_feeds(*read_tables(spark, data_dir, *tables))


def report_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full report as a CSV extract and read it back."""
    target_dir = output_dir or new_scratch_path(spark, "output")
    csv_extract.write_extract(yoy_report(spark, data_dir), target_dir)
    return csv_extract.read_extract(spark, target_dir)


def extract_republish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Publish the extract, upsert the staged rows and republish to the same path."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    target_dir = extract_dir or warehouse.path
    csv_extract.write_extract(yoy_report(spark, warehouse.path), target_dir)
    load.upsert_staged(warehouse, read_table(spark, data_dir, STAGED_PANEL))
    csv_extract.write_extract(yoy_report(spark, warehouse.path), target_dir)
    return csv_extract.read_numbered_extract(spark, target_dir)


def kpi_snapshot(
    spark: SparkSession, data_dir: str, year: int = OVERVIEW_YEAR
) -> DataFrame:
    """Return each country's KPI card for `year`: formatted rate, change, growth and inflation."""
    return overview.kpi_cards(yoy.build_report_rows(Star.read(spark, data_dir)), year)


def latest_complete_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest year with all measures and its lag behind the latest overall."""
    return overview.latest_complete_year(Star.read(spark, data_dir))


def top_depreciations(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top `size` countries by currency depreciation for each year."""
    return overview.top_depreciations(
        yoy.build_report_rows(Star.read(spark, data_dir)), size
    )


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's distinct country names, numbered in order, for a country picker."""
    return ledger.country_list(Star.read(spark, data_dir))


def country_ledger(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return one country's history with display headings, defaulting to the first by name."""
    return ledger.country_ledger(Star.read(spark, data_dir), country)


def yoy_trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend chart's year-by-country matrix of percentage changes in long format."""
    return matrix.trend_cells(yoy.build_report_rows(Star.read(spark, data_dir)))


def yoy_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the trend matrix to a row per country and a column per year, to fit many countries."""
    return matrix.pivot_by_year(
        yoy.build_report_rows(Star.read(spark, data_dir)), DEFAULT_SETTINGS.years
    )


def region_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by region and year, with subtotals, a grand total and exact medians."""
    star = Star.read(spark, data_dir)
    return regions.region_year_rollup(
        yoy.build_report_rows(star), max_rows=star.facts.count()
    )


def region_weighted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional growth and inflation, weighted by each country's GDP in USD."""
    tables = (REGISTRY, FX_DAILY, INDICATOR_OBS)
    return regions.weighted_growth(*read_tables(spark, data_dir, *tables))
