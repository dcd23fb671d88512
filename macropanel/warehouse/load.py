"""Warehouse write operations. Each is idempotent and safe to retry after an interruption."""

from pyspark.sql import DataFrame

from macropanel.operators.keys import require_unique_keys
from macropanel.session import materialize, temporary_tables
from macropanel.settings import DEFAULT_SETTINGS, LoadSettings
from macropanel.sources.schemas import DIM_COUNTRIES, DIM_TIME, FACTS, STAGED_PANEL
from macropanel.sources.store import Store, Transaction
from macropanel.sources.tables import Table
from macropanel.warehouse import dimensions, facts, panel
from macropanel.warehouse.star import STAR_TABLES, Star

QUARANTINE = Table(
    "staged_quarantine", {**STAGED_PANEL.columns, "reason": "string"}, ("row_id",)
)
REFRESHED_KEYS = Table("refreshed_keys", dict.fromkeys(FACTS.key, "bigint"), FACTS.key)


def copy_warehouse(source: Store, target: Store) -> Store:
    """Copy any star schema tables that `target` is missing from `source`, and return `target`."""
    source_snapshot = source.snapshot()
    source_snapshot.require(*STAR_TABLES)
    with target.transaction() as transaction:
        for table in STAR_TABLES:
            if not transaction.has(table):
                transaction.replace(table, source_snapshot.read(table))
    return target


def initialise(
    warehouse: Store, registry: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> None:
    """Create missing tables, and seed both dimensions if the country dimension is empty."""
    spark = warehouse.spark
    with warehouse.transaction() as transaction:
        if transaction.read(DIM_COUNTRIES).isEmpty():
            existing_years = transaction.read(DIM_TIME)
            missing_years = dimensions.build_year_dimension(spark, settings).join(
                existing_years, "year", "left_anti"
            )
            _validate_and_write(
                transaction, DIM_TIME, existing_years.unionByName(missing_years)
            )
            countries = dimensions.build_country_dimension(registry, settings)
            _validate_and_write(transaction, DIM_COUNTRIES, countries)
        for table in STAR_TABLES:
            if not transaction.has(table):
                transaction.create(table)


def load(
    warehouse: Store, feeds: panel.Feeds, settings: LoadSettings = DEFAULT_SETTINGS
) -> None:
    """Initialise the warehouse if needed and refresh its facts."""
    initialise(warehouse, feeds.registry, settings)
    refresh(warehouse, feeds, settings)


def refresh(
    warehouse: Store,
    feeds: panel.Feeds,
    settings: LoadSettings = DEFAULT_SETTINGS,
    record_keys: bool = False,
) -> None:
    """Upsert facts from the latest responses for the countries and years in the dimensions.

    If `record_keys` is set, write the upserted key pairs to `REFRESHED_KEYS` in the same commit.
    """
    with warehouse.transaction() as transaction:
        staged = panel.build_staged_panel(feeds, settings)
        incoming = facts.incoming_facts(staged, Star.of(transaction), ["ordinal"])
        upserted = _upsert(transaction, incoming)
        if record_keys:
            transaction.replace(REFRESHED_KEYS, upserted)


def upsert_staged(warehouse: Store, staged: DataFrame) -> None:
    """Upsert the latest staged row for each key pair. Nulls overwrite existing values."""
    with warehouse.transaction() as transaction:
        _upsert(transaction, facts.incoming_facts(staged, Star.of(transaction)))


def merge_staged(warehouse: Store, staged: DataFrame) -> None:
    """Merge staged rows per measure. Missing and fallback values never overwrite existing ones."""
    with warehouse.transaction() as transaction:
        merged = materialize(facts.merge_valid_measures(staged, Star.of(transaction)))
        _validate_and_write(transaction, FACTS, merged)


def quarantine_unmapped(target: Store, staged: DataFrame, star: Star) -> DataFrame:
    """Quarantine and return staged rows that fail key lookup, with all columns and the reason."""
    return target.publish(QUARANTINE, facts.split_by_mapping(staged, star).rejected)


def sync_countries(
    warehouse: Store, registry: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the registry into the country dimension and return its rows with the action taken."""
    with temporary_tables(
        warehouse.spark
    ) as retain, warehouse.transaction() as transaction:
        star = Star.of(transaction)
        merged = retain(
            dimensions.merge_registry(star.countries, registry, star.facts, settings)
        )
        _validate_and_write(transaction, DIM_COUNTRIES, merged)
    return merged


def _upsert(transaction: Transaction, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming rows in a single merge and return them.

    Both inputs are checked for unique keys, which guarantees unique keys in the result.
    """
    incoming = materialize(FACTS.conform(incoming))
    for df in (incoming, transaction.read(FACTS)):
        require_unique_keys(df, FACTS.key, FACTS.name)
    transaction.merge(FACTS, incoming)
    return incoming


def _validate_and_write(transaction: Transaction, table: Table, df: DataFrame) -> None:
    require_unique_keys(df, table.key, table.name)
    transaction.replace(table, df)
