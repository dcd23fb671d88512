"""Built-in jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. No job modifies its input directory.

Jobs that need both the feeds and the star schema take a `warehouse_dir` for a star schema stored
separately, and update that warehouse in place unless `output_dir` is also given. Without a
`warehouse_dir`, they read the star schema from the input directory and update a copy.
"""

from pyspark.sql import SparkSession

from macropanel.session import new_scratch_path
from macropanel.sources.store import Store
from macropanel.warehouse.load import copy_warehouse


def output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return a job's output store, defaulting to a new scratch directory."""
    return Store(spark, output_dir or new_scratch_path(spark, "output"))


def get_or_copy_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    warehouse_dir: str | None = None,
) -> Store:
    """Return the warehouse to update, copying the star schema if the output store has none."""
    source = Store(spark, warehouse_dir or data_dir)
    return copy_warehouse(source, output_store(spark, output_dir or warehouse_dir))
