"""Intermediate steps and slices of the report, for checking values or feeding page components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators.ordering import with_position
from macropanel.reports import ledger, matrix, overview, yoy
from macropanel.settings import OVERVIEW_YEAR
from macropanel.sources.schemas import MEASURES, REPORT
from macropanel.warehouse.star import Star

_ROW = ("country_key", "country", "year")


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as stored."""
    return Star.read(spark, data_dir).facts


def joined_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with the country name and year joined from the dimensions."""
    joined = Star.read(spark, data_dir).joined()
    return joined.withColumnRenamed("country_name", "country").select(*_ROW, *MEASURES)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate and its net change from the previous row."""
    return _read_report_rows(spark, data_dir).select(*_ROW, "fx_rate", "fx_net_change")


def percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate and its percentage change from the previous row."""
    return _read_report_rows(spark, data_dir).select(
        *_ROW, "fx_rate", "fx_yoy_volatility_pct"
    )


def numbered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report with each row's `position` in report order, for pagination."""
    numbered = with_position(
        _read_report_rows(spark, data_dir), yoy.report_order(), "position"
    )
    return numbered.select("position", *REPORT.columns)


def report_head(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the first `size` rows of the report."""
    return yoy.report_head(_read_report_rows(spark, data_dir), size)


def year_slice(
    spark: SparkSession, data_dir: str, year: int = OVERVIEW_YEAR
) -> DataFrame:
    """Return the report rows for one year."""
    return overview.year_slice(_read_report_rows(spark, data_dir), year).select(
        *REPORT.columns
    )


def country_slice(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return the report rows for one country, defaulting to the first by name."""
    return ledger.country_slice(Star.read(spark, data_dir), country).select(
        *REPORT.columns
    )


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all report rows with a `line_no` within each country, latest year first."""
    return ledger.with_line_numbers(Star.read(spark, data_dir)).select(
        "line_no", *REPORT.columns
    )


def all_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledgers in report order, with the country name and display headings."""
    return ledger.with_display_headings(
        yoy.sorted_report(_read_report_rows(spark, data_dir)), "country"
    )


def wide_matrix(
    spark: SparkSession, data_dir: str, countries: Sequence[str]
) -> DataFrame:
    """Return the trend matrix with a column for each of the given countries."""
    return matrix.pivot_by_country(_read_report_rows(spark, data_dir), countries)


def matrix_pages(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Return the full trend matrix, pivoted into pages of `width` countries."""
    return matrix.pivot_country_pages(_read_report_rows(spark, data_dir), width)


def active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse trend matrix, excluding years that are null for every country."""
    return matrix.drop_empty_years(
        matrix.build_cells(_read_report_rows(spark, data_dir))
    )


def rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's rate, formatted for its KPI card."""
    return _select_labels(spark, data_dir, "rate_label")


def delta_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's rate change, formatted for its KPI card."""
    return _select_labels(spark, data_dir, "delta_label")


def percent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's GDP growth and inflation, formatted for its KPI card."""
    return _select_labels(spark, data_dir, "gdp_label", "inflation_label")


def movement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's movement flag, which sets its KPI card's colour scheme."""
    return _select_labels(spark, data_dir, "movement_flag")


def _read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return yoy.build_report_rows(Star.read(spark, data_dir))


def _select_labels(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    return overview.with_display_labels(_read_report_rows(spark, data_dir)).select(
        *_ROW, *labels
    )
