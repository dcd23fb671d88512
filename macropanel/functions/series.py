"""Column expressions for yearly time series with at most one row per key and `year`."""

from collections.abc import Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    struct,
    when,
)


def collect_year_map(value: Column | str, only: Column | None = None) -> Column:
    """Aggregate rows into a map from year to `value`, optionally filtered by `only`."""
    entry = struct("year", value)
    return map_from_entries(collect_list(entry if only is None else when(only, entry)))


def year_lookup(values: Mapping[int, float | None]) -> Column:
    """Build a literal map from year to value."""
    entries = (lit(part) for pair in sorted(values.items()) for part in pair)
    return create_map(*entries).cast("map<int, double>")


def in_years(years: range) -> Column:
    """Check whether the row's year is within the range."""
    return col("year").between(years.start, years.stop - 1)


def year_window(key: str = "country_key") -> WindowSpec:
    """Return a window partitioned by `key` and ordered by year."""
    return Window.partitionBy(key).orderBy("year")


def lag_years(value: Column | str, years: int = 1, key: str = "country_key") -> Column:
    """Return the value exactly `years` calendar years earlier, or null if that year has no row."""
    return F.max(value).over(year_window(key).rangeBetween(-years, -years))


def lead_years(value: Column | str, years: int = 1, key: str = "country_key") -> Column:
    """Return the value exactly `years` calendar years later, or null if that year has no row."""
    return lag_years(value, -years, key)
