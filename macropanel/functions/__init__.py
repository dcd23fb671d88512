"""Column expressions that use only built-in Spark functions and run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often it is referenced."""
    return transform(array(value), func)[0]
