"""SCD Type 2 history of the fact versions that upserts overwrite, with validity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from macropanel.operators.latest import latest
from macropanel.sources.schemas import STAGING_ORDER
from macropanel.sources.tables import Table
from macropanel.warehouse.facts import (
    STAGED_KEY,
    STAGED_MEASURES,
    drop_null_years,
    replace_nan_with_null,
)

FACT_HISTORY = Table(
    "fact_history",
    {
        "country_name": "string",
        "year": "int",
        "version_no": "int",
        **dict.fromkeys(STAGED_MEASURES, "double"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "n_runs": "bigint",
    },
    key=(*STAGED_KEY, "version_no"),
)


def build_fact_history(staged: DataFrame) -> DataFrame:
    """Collapse consecutive load runs with identical measures into versions, per country and year.

    Each key is deduplicated to one row per run first, so window partition size is bounded by the
    number of runs.
    """
    cleaned = replace_nan_with_null(drop_null_years(staged)).select(
        *STAGED_KEY, *STAGING_ORDER, *STAGED_MEASURES
    )
    latest_per_run = latest(cleaned, [*STAGED_KEY, "staged_at"], ["row_id"])

    key_window = Window.partitionBy(*STAGED_KEY)
    ordered_window = key_window.orderBy("staged_at")
    measures = struct(*STAGED_MEASURES)
    version_starts = latest_per_run.withColumns(
        {
            "repeats": measures.eqNullSafe(lag(measures).over(ordered_window)),
            "run_no": row_number().over(ordered_window),
            "all_runs": count("*").over(key_window),
        }
    ).filter(~col("repeats"))
    next_start = coalesce(lead("run_no").over(ordered_window), col("all_runs") + 1)
    return version_starts.select(
        *STAGED_KEY,
        row_number().over(ordered_window).alias("version_no"),
        *STAGED_MEASURES,
        col("staged_at").alias("valid_from"),
        lead("staged_at").over(ordered_window).alias("valid_to"),
        (next_start - col("run_no")).alias("n_runs"),
    )
