"""Seed data for the three manually maintained reference tables, covering four countries."""

from pyspark.sql import SparkSession

from macropanel.sources.schemas import FX_OVERRIDES, INDICATORS, REGISTRY

# Ordinal, country name, region, currency code and the indicator service's country code.
SEED_COUNTRIES = (
    (1, "Kenya", "Sub-Saharan Africa", "KES", "KEN"),
    (2, "Germany", "Eurozone", "EUR", "DEU"),
    (3, "United Kingdom", "Europe", "GBP", "GBR"),
    (4, "United States", "North America", "USD", "USA"),
)

# Indicator codes for real GDP growth and consumer price inflation.
SEED_CATALOGUE = (("NY.GDP.MKTP.KD.ZG", "gdp"), ("FP.CPI.TOTL.ZG", "inflation"))

# Annual rates for the Kenyan shilling, which the FX service does not quote.
SEED_OVERRIDES = (
    ("KES", 2020, 106.45),
    ("KES", 2021, 109.65),
    ("KES", 2022, 117.85),
    ("KES", 2023, 139.85),
    ("KES", 2024, 129.20),
    ("KES", 2025, 128.50),
    ("KES", 2026, 128.00),
)


def write_seed_tables(spark: SparkSession, folder: str) -> None:
    """Write the registry, catalogue and overrides to `folder`, skipping any that already exist."""
    for table, rows in (
        (REGISTRY, SEED_COUNTRIES),
        (INDICATORS, SEED_CATALOGUE),
        (FX_OVERRIDES, SEED_OVERRIDES),
    ):
        writer = spark.createDataFrame(list(rows), table.ddl).coalesce(1).write
        writer.mode("ignore").parquet(table.path_in(folder))
