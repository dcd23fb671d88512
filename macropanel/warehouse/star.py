"""Read the star schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from macropanel.functions.numbers import finite
from macropanel.sources.inputs import read_tables
from macropanel.sources.schemas import DIM_COUNTRIES, DIM_TIME, FACTS, MEASURES
from macropanel.sources.store import Snapshot

STAR_TABLES = (FACTS, DIM_COUNTRIES, DIM_TIME)


class Star(NamedTuple):
    """The fact table and its two dimensions."""

    facts: DataFrame
    countries: DataFrame
    years: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Star":
        """Read all three tables from the same snapshot."""
        return cls(*map(snapshot.read, STAR_TABLES))

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Star":
        """Read the star schema from a loaded warehouse or a directory of plain Parquet tables."""
        return cls(*read_tables(spark, input_dir, *STAR_TABLES))

    def calendar(self) -> DataFrame:
        """Return the year dimension with a broadcast hint. At one row per year, it stays small."""
        return self.years.hint("broadcast")

    def joined(self) -> DataFrame:
        """Inner join the facts to both dimensions, replacing non-finite measures with null.

        The country dimension grows with the data, so Spark decides by size whether to broadcast it.
        """
        facts = self.facts.withColumns({name: finite(name) for name in MEASURES})
        return facts.join(self.calendar(), "time_key").join(
            self.countries, "country_key"
        )
