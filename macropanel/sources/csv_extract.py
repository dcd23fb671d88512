"""Read and write the report as a lossless, spreadsheet-compatible CSV extract."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from macropanel.operators.ordering import with_position
from macropanel.sources import files
from macropanel.sources.schemas import REPORT

# The extract name that external consumers rely on, and the archive folder for previous extracts.
EXTRACT_NAME = "macro_warehouse_analytics_extract.csv"
RETIRED_FOLDER = ".retired_extracts"

# Embedded quotes are doubled, nulls are empty fields and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(report: DataFrame, folder: str) -> str:
    """Publish the report as `EXTRACT_NAME` in `folder` and return its path.

    The extract is a folder with one file per partition, so file name order preserves the report's
    sort order. It is written to a staging path and renamed once complete. The previous extract is
    archived in `RETIRED_FOLDER`; nothing else in `folder` is modified.
    """
    spark = report.sparkSession
    path = f"{folder}/{EXTRACT_NAME}"
    archive_path = f"{folder}/{RETIRED_FOLDER}/{uuid.uuid4().hex}"
    REPORT.conform(report).write.options(**CSV_DIALECT).csv(f"{archive_path}-draft")
    if files.exists(spark, path):
        files.rename(spark, path, archive_path)
    files.rename(spark, f"{archive_path}-draft", path)
    return path


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV extract from `folder`."""
    reader = spark.read.schema(REPORT.ddl).options(**CSV_DIALECT, multiLine=True)
    # Spark reads a quoted empty string as null. Country names are never null, so restore it.
    return reader.csv(f"{folder}/{EXTRACT_NAME}").fillna({"country": ""})


def read_numbered_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extract with a 1-based `position` column that follows file and row order."""
    # Multiline CSV files are not splittable, so a single task reads each file in order.
    sort_cols = {
        "file": col("_metadata.file_name"),
        "line": monotonically_increasing_id(),
    }
    df = read_extract(spark, folder).withColumns(sort_cols)
    return with_position(df, list(sort_cols), "position").select(
        "position", *REPORT.columns
    )
