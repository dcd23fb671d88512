"""Apply the backlog of staged load runs. A run is all staged rows with the same `staged_at`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from macropanel.sources.schemas import FACTS
from macropanel.sources.store import Store, Transaction
from macropanel.sources.tables import Table
from macropanel.warehouse.facts import STAGED_KEY, incoming_facts, resolve_keys
from macropanel.warehouse.star import Star

RUN_LOG = Table(
    "run_log",
    {
        "staged_at": "timestamp_ntz",
        "staged_rows": "bigint",
        "skipped_rows": "bigint",
        "inserted_keys": "bigint",
        "replaced_keys": "bigint",
        "fact_rows": "bigint",
    },
    key=("staged_at",),
)


def pending_runs(warehouse: Store, staged: DataFrame) -> DataFrame:
    """Return the `staged_at` of each run that is not yet in the warehouse's run log."""
    runs = staged.select("staged_at").distinct()
    return runs.join(warehouse.read(RUN_LOG), "staged_at", "left_anti")


def apply_pending_runs(
    warehouse: Store,
    staged: DataFrame,
    max_runs: int | None = None,
    runs_per_commit: int = 256,
) -> int:
    """Apply pending runs oldest first, up to `max_runs` if set, and return the number applied.

    Each commit writes the facts and log entries for up to `runs_per_commit` runs. The result is the
    same as applying each run separately, but takes one pass per commit instead of one per run.
    """
    n_applied = 0
    while max_runs is None or n_applied < max_runs:
        limit = (
            runs_per_commit
            if max_runs is None
            else min(runs_per_commit, max_runs - n_applied)
        )
        pending_df = pending_runs(warehouse, staged).orderBy("staged_at")
        runs = [row["staged_at"].isoformat() for row in pending_df.take(limit)]
        if runs:
            with warehouse.transaction() as transaction:
                _apply_runs(transaction, staged, runs)
        n_applied += len(runs)
        if len(runs) < limit:
            break
    return n_applied


def _apply_runs(transaction: Transaction, staged: DataFrame, runs: list[str]) -> None:
    star = Star.of(transaction)
    timestamps = [lit(run).cast("timestamp_ntz") for run in runs]
    transaction.append(
        RUN_LOG,
        _build_run_log_entries(staged.filter(col("staged_at").isin(timestamps)), star),
    )
    # Replay newer runs that are already logged so a late-arriving run cannot overwrite them.
    run_log = transaction.read(RUN_LOG)
    df = staged.filter(col("staged_at") >= timestamps[0]).join(
        run_log, "staged_at", "left_semi"
    )
    transaction.upsert(FACTS, incoming_facts(df, star))


def _build_run_log_entries(staged: DataFrame, star: Star) -> DataFrame:
    """Compute load metrics per run. A new fact key counts as an insert in its earliest run.

    Each partition of either window holds at most one row per run in this commit.
    """
    counts = staged.groupBy("staged_at", *STAGED_KEY).agg(
        count_distinct("row_id").alias("n_rows")
    )
    existing_keys = star.facts.select(*FACTS.key, lit(True).alias("stored"))
    is_resolved = col("country_key").isNotNull() & col("time_key").isNotNull()
    first_run = F.min("staged_at").over(Window.partitionBy(*STAGED_KEY))
    is_insert = is_resolved & col("stored").isNull() & (col("staged_at") == first_run)
    entries = (
        resolve_keys(counts, star, "left")
        .join(existing_keys, list(FACTS.key), "left")
        .withColumn("inserted", is_insert)
        .groupBy("staged_at")
        .agg(
            F.sum("n_rows").alias("staged_rows"),
            F.sum(when(is_resolved, 0).otherwise(col("n_rows"))).alias("skipped_rows"),
            count_if("inserted").alias("inserted_keys"),
            count_if(is_resolved & ~col("inserted")).alias("replaced_keys"),
        )
        .withColumn("rows_before", star.facts.agg(count("*")).scalar())
    )
    cumulative_inserts = F.sum("inserted_keys").over(
        Window.partitionBy("rows_before").orderBy("staged_at")
    )
    return entries.withColumn("fact_rows", col("rows_before") + cumulative_inserts)
