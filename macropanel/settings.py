"""Business settings for the warehouse."""

from dataclasses import dataclass

# The currency that all rates are quoted against, and the reporting year for the overview.
BASE_CURRENCY = "USD"
OVERVIEW_YEAR = 2024

# Catalogue names of the two indicators stored in the warehouse, and of the full set.
STORED_INDICATORS = ("gdp", "inflation")
ALL_INDICATORS = (
    *STORED_INDICATORS,
    "gdp_local",
    "unemployment",
    "policy_rate",
    "current_account",
)


@dataclass(frozen=True)
class LoadSettings:
    """Year range, initial surrogate keys and fallback FX rate for a new warehouse."""

    first_year: int = 2020
    last_year: int = 2026
    first_country_key: int = 100
    first_time_key: int = 200
    fallback_rate: float = 1.0

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)


DEFAULT_SETTINGS = LoadSettings()
