"""A unified log of FX and indicator service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

FX_FEED = "fx"
INDICATOR_FEED = "indicator"

# `series_code` is a currency or country code; `indicator_code` is null for the FX feed.
SERIES_KEY = ("feed", "series_code", "indicator_code")


def build_response_log(
    fx_responses: DataFrame, indicator_responses: DataFrame
) -> DataFrame:
    """Union both feeds (batch or streaming) under `SERIES_KEY`. IDs are only unique per feed."""
    fx_df = fx_responses.withColumnRenamed("currency_code", "series_code")
    indicator_df = indicator_responses.withColumnRenamed("wb_code", "series_code")
    return fx_df.withColumn("feed", lit(FX_FEED)).unionByName(
        indicator_df.withColumn("feed", lit(INDICATOR_FEED)), allowMissingColumns=True
    )


def split_log(log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a log into FX and indicator responses, restoring their original column names."""
    fx_df = log_df.filter(col("feed") == FX_FEED).drop("feed", "indicator_code")
    indicator_df = log_df.filter(col("feed") == INDICATOR_FEED).drop("feed")
    return (
        fx_df.withColumnRenamed("series_code", "currency_code"),
        indicator_df.withColumnRenamed("series_code", "wb_code"),
    )
