"""Parse years and dates from raw feed strings."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from macropanel.functions import as_column

# Match exactly yyyy-MM-dd, rejecting 0000 because the calendar has no year zero.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def period_to_year(period: Column | str) -> Column:
    """Cast a period label to an integer year, returning null for labels such as `2023Q1`."""
    return as_column(period).try_cast("int")


def year_from_date_text(text: Column | str) -> Column:
    """Return the integer before the first `-`, or null. The rest of the date is not validated."""
    return period_to_year(substring_index(as_column(text), "-", 1))


def iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if the format or date is invalid."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
