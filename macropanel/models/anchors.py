"""Detect currencies that track an anchor currency, and the year in which they decouple.

Such a currency floats against the dollar both before and after, so its own series shows no
structural break.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    month,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from macropanel.functions.numbers import array_median
from macropanel.functions.series import collect_year_map, lag_years
from macropanel.operators.neighbours import find_nearest_within_radius
from macropanel.operators.skew import salted_join
from macropanel.session import materialize, temporary_tables

# Thresholds on the cosine similarity of two currencies' monthly returns within a year.
LINKED_SIMILARITY = 0.98
BROKEN_SIMILARITY = 0.9

# A return vector with a smaller norm indicates a dollar peg and has no meaningful direction.
_MIN_RETURN_NORM = 0.005


def detect_anchor_links(daily_rates: DataFrame) -> DataFrame:
    """Return each quoted currency-year's `status` and its linked partner from last year, if any.

    The partner is the exact nearest neighbour by cosine similarity of monthly returns. High
    similarity can occur by chance in one year but rarely in two, so `following` and `left` both
    require two consecutive linked years. A currency that is still linked to any partner has not
    left, which distinguishes the one leaving a bloc from the remaining members. Other years are
    `independent`, unless they have no direction vector: those are `incomplete` if a month has no
    quotes, and `pegged` if the dollar rate is nearly constant.
    """
    join_keys = ["currency_code", "year"]
    with temporary_tables(daily_rates.sparkSession) as persist_result:
        vectors = materialize(
            _compute_unit_return_vectors(daily_rates).withColumn(
                "id", xxhash64(*join_keys)
            )
        )
        links = _links(vectors.dropna(subset="direction"))
        status = coalesce("status", "lack", lit("independent"))
        classified = vectors.join(links, join_keys, "left").withColumn("status", status)
        return persist_result(classified.select(links.columns))


def _links(vectors: DataFrame) -> DataFrame:
    partners = _find_nearest_partners(vectors)
    is_linked = col("similarity") >= LINKED_SIMILARITY
    candidates = partners.select(
        "currency_code",
        "year",
        col("partner_code").isNull().alias("alone"),
        lag_years("partner_code", key="currency_code").alias("partner_code"),
    )

    histories = vectors.groupBy("currency_code").agg(
        collect_year_map("direction").alias("own")
    )
    paired_histories = salted_join(
        candidates.join(histories, "currency_code"),
        histories.toDF("partner_code", "theirs"),
        ["partner_code"],
        "inner",
        spread_by="currency_code",
        census=partners,
    )

    def similarity_at_lag(lag: int) -> Column:
        year = col("year") - lag
        return _dot(col("own")[year], col("theirs")[year])

    scored = paired_histories.select(
        *candidates.columns,
        similarity_at_lag(2).alias("similarity_earlier"),
        similarity_at_lag(1).alias("similarity_before"),
        similarity_at_lag(0).alias("similarity"),
    )
    is_decoupled = col("alone") & (col("similarity") < BROKEN_SIMILARITY)
    was_linked = col("similarity_earlier") >= LINKED_SIMILARITY
    status = when(is_linked, "following").when(is_decoupled & was_linked, "left")
    return scored.withColumn("status", status).drop("alone", "similarity_earlier")


def _compute_unit_return_vectors(daily_rates: DataFrame) -> DataFrame:
    """Compute the unit vector of the 11 log returns between monthly medians per currency-year.

    If the vector is undefined, `direction` is null and `lack` gives the reason.
    """
    monthly_rates = daily_rates.groupBy(
        "currency_code",
        F.year("rate_date").alias("year"),
        month("rate_date").alias("month"),
    ).agg(sort_array(collect_list("fx_rate")).alias("rates"))
    log_level = struct("month", log(array_median("rates")).alias("level"))
    log_returns = zip_with(
        F.slice("levels", 1, 11), F.slice("levels", 2, 11), lambda a, b: b - a
    )
    null_reason = when(size("levels") < 12, "incomplete")
    null_reason = null_reason.when(col("length") < _MIN_RETURN_NORM, "pegged")
    unit_vector = transform("moves", lambda log_return: log_return / col("length"))
    return (
        monthly_rates.groupBy("currency_code", "year")
        .agg(sort_array(collect_list(log_level))["level"].alias("levels"))
        .withColumn("moves", log_returns)
        .withColumn("length", sqrt(_dot(col("moves"), col("moves"))))
        .withColumns(
            {"lack": null_reason, "direction": when(null_reason.isNull(), unit_vector)}
        )
        .select("currency_code", "year", "direction", "lack")
    )


def _find_nearest_partners(vectors: DataFrame) -> DataFrame:
    """Find each currency-year's nearest neighbour. `partner_code` is null if none is linked."""
    points = vectors.selectExpr("id", "direction AS point", "year AS space")
    nearest = find_nearest_within_radius(
        points, radius=math.sqrt(2 - 2 * LINKED_SIMILARITY)
    )
    code_lookup = vectors.selectExpr("id AS neighbour", "currency_code AS partner_code")
    nearest_with_codes = salted_join(
        nearest, code_lookup, ["neighbour"], "inner", spread_by="id"
    )
    partners = vectors.join(nearest_with_codes, "id", "left")
    return materialize(partners.select("currency_code", "year", "partner_code"))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
