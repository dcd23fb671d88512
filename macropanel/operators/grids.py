"""Cross joins that build dense grids, such as every country and year combination."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode


def cross_join_distinct(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Cross join `df` with the distinct values of `column` in `values_df`.

    The values are sent to every task as one array, so their cardinality must not grow with the
    data. Calendar years and catalogue entries are suitable examples.
    """
    with_values = df.withColumn(column, values_df.agg(collect_set(column)).scalar())
    return with_values.withColumn(column, explode(column))
