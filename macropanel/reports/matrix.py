"""Year-by-country matrices of percentage changes. Duplicate names resolve to the highest key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    max_by,
    try_element_at,
    when,
)

from macropanel.functions.series import collect_year_map
from macropanel.operators.grids import cross_join_distinct
from macropanel.operators.ordering import with_position

_PERCENT = "fx_yoy_volatility_pct"


def build_cells(report: DataFrame) -> DataFrame:
    """Aggregate the report to one percentage change per country name and year."""
    return report.groupBy("country", "year").agg(_cell_value().alias(_PERCENT))


def active_years(matrix_cells: DataFrame) -> DataFrame:
    """Return the years in which at least one country has a non-null percentage change."""
    return matrix_cells.filter(col(_PERCENT).isNotNull()).select("year").distinct()


def drop_empty_years(matrix_cells: DataFrame) -> DataFrame:
    """Filter cells to the active years, which are bounded by the calendar and safe to broadcast."""
    return matrix_cells.join(broadcast(active_years(matrix_cells)), "year", "left_semi")


def trend_cells(report: DataFrame) -> DataFrame:
    """Return the dense matrix in long format: a row per country and active year, including nulls.

    There are too many countries to pivot into columns, so `column_no` gives each one's position.
    """
    year_maps = (
        build_cells(report)
        .groupBy("country")
        .agg(collect_year_map(_PERCENT).alias("cells"))
    )
    numbered = with_position(year_maps, ["country"], "column_no")
    years = active_years(numbered.select(explode("cells").alias("year", _PERCENT)))
    return cross_join_distinct(numbered, years, "year").select(
        "year",
        "country",
        "column_no",
        try_element_at("cells", col("year")).alias(_PERCENT),
    )


def pivot_country_pages(report: DataFrame, page_size: int = 10) -> DataFrame:
    """Pivot the matrix into pages of `page_size` countries in name order: a row per page and year.

    `country_1` holds the country name for the percentage in `pct_1`, and so on. The last page is
    padded with nulls.
    """
    index = col("column_no") - 1
    columns = (
        F.max(when(index % page_size == offset, col(source_col))).alias(
            f"{prefix}_{offset + 1}"
        )
        for offset in range(page_size)
        for prefix, source_col in (("country", "country"), ("pct", _PERCENT))
    )
    page = (floor(index / page_size) + 1).alias("page")
    return (
        trend_cells(report).groupBy(page, "year").agg(*columns).orderBy("page", "year")
    )


def pivot_by_country(report: DataFrame, countries: Iterable[str]) -> DataFrame:
    """Pivot the given countries into columns in name order, dropping years that are all null."""
    names = sorted(set(countries))
    # Names may contain dots or backticks, or differ only in case, so use temporary aliases first.
    aliases = [f"slot_{i}" for i in range(len(names))]
    pivoted = (
        report.filter(col("country").isin(names))
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            *(
                _cell_value(col("country") == name).alias(alias)
                for name, alias in zip(names, aliases)
            ),
        )
    )
    non_empty = (
        pivoted.dropna(how="all", subset=aliases)
        .orderBy("year")
        .select("year", *aliases)
    )
    return non_empty.toDF("year", *names)


def pivot_by_year(report: DataFrame, years: Iterable[int]) -> DataFrame:
    """Pivot the given years into columns such as `y2024`, with one row per country name."""
    columns = (_cell_value(col("year") == year).alias(f"y{year}") for year in years)
    return report.groupBy("country").agg(*columns)


def _cell_value(condition: Column | None = None) -> Column:
    key = col("country_key")
    return max_by(_PERCENT, key if condition is None else when(condition, key))
