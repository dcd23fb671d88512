"""Jobs that create and update the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macropanel.analytics.daily import get_daily_rates
from macropanel.plans import output_store, get_or_copy_warehouse
from macropanel.reports.yoy import report_head, build_report_rows
from macropanel.sources.inputs import read_table
from macropanel.sources.schemas import FACTS, FX_DAILY, REGISTRY, STAGED_PANEL
from macropanel.warehouse import backlog, history, load, maintenance, repair
from macropanel.warehouse.panel import Feeds
from macropanel.warehouse.star import Star


def warehouse_init(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the star schema twice to exercise idempotency, and return both dimensions."""
    warehouse = output_store(spark, output_dir)
    for _ in range(2):
        load.initialise(warehouse, read_table(spark, data_dir, REGISTRY))
    star = Star.of(warehouse.snapshot())
    countries = star.countries.select(lit("dim_countries").alias("dimension"), "*")
    years = star.years.select(lit("dim_time").alias("dimension"), "*")
    return countries.withColumnRenamed("country_key", "dim_key").unionByName(
        years.withColumnRenamed("time_key", "dim_key"), allowMissingColumns=True
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw responses into a star schema and return the yearly fact table."""
    warehouse = output_store(spark, output_dir)
    load.load(warehouse, Feeds.read(spark, data_dir))
    return warehouse.read(FACTS)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the latest responses into an existing warehouse, leaving its dimensions unchanged."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    load.refresh(warehouse, Feeds.read(spark, data_dir))
    return warehouse.read(FACTS)


def load_and_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Initialise and load a warehouse, then return the first `size` rows of its report."""
    warehouse = output_store(spark, output_dir)
    load.load(warehouse, Feeds.read(spark, data_dir))
    return report_head(build_report_rows(Star.of(warehouse.snapshot())), size)


def fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert the staged rows into the fact table."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    load.upsert_staged(warehouse, read_table(spark, data_dir, STAGED_PANEL))
    return warehouse.read(FACTS)


def fact_upsert_guarded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge staged rows without overwriting valid values with missing values or fallback rates."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    load.merge_staged(warehouse, read_table(spark, data_dir, STAGED_PANEL))
    return warehouse.read(FACTS)


def staged_runs_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply half of the pending runs, resume from the persisted state and return the run log."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    staged = read_table(spark, data_dir, STAGED_PANEL)
    backlog.apply_pending_runs(
        warehouse, staged, backlog.pending_runs(warehouse, staged).count() // 2
    )

    reopened = output_store(spark, warehouse.path)
    backlog.apply_pending_runs(reopened, staged)
    return reopened.read(backlog.RUN_LOG)


def fact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every staged version of each country-year fact with its validity period."""
    versions = history.build_fact_history(read_table(spark, data_dir, STAGED_PANEL))
    return output_store(spark, output_dir).publish(history.FACT_HISTORY, versions)


def dim_country_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Sync the country dimension with the registry, preserving existing surrogate keys."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    return load.sync_countries(warehouse, read_table(spark, data_dir, REGISTRY))


def warehouse_maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the country sync, audits and refresh on a warehouse and return a summary report."""
    facts_before = Star.read(spark, warehouse_dir or data_dir).facts
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    maintenance.run_maintenance_cycle(warehouse, Feeds.read(spark, data_dir))
    return maintenance.cycle_report(warehouse.snapshot(), facts_before)


def warehouse_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Quarantine orphaned facts, merge keys that share a name and backfill missing rates."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    return repair.repair(
        warehouse, get_daily_rates(read_table(spark, data_dir, FX_DAILY))
    )
