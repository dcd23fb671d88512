"""Similarity search and clustering for economies and currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    forall,
    least,
    size,
    sort_array,
    when,
)

from macropanel.analytics.daily import yearly_rates
from macropanel.analytics.yearly import with_rate_change
from macropanel.functions.numbers import array_median, percent_change
from macropanel.functions.series import in_years
from macropanel.operators.kmeans import with_cluster
from macropanel.operators.neighbours import find_nearest_neighbours
from macropanel.operators.proximity import cluster_by_distance
from macropanel.operators.skew import salted_join
from macropanel.session import materialize


def find_peer_economies(facts: DataFrame, years: range, n_peers: int = 5) -> DataFrame:
    """Find each country's nearest neighbours by growth and inflation across all of `years`.

    The search is approximate, with about 99% recall.
    """
    features = [
        _value_in_year(name, year)
        for name in ("gdp_growth_pct", "inflation_rate_pct")
        for year in years
    ]
    period_facts = facts.filter(in_years(years))
    vectors = _build_feature_vectors(period_facts, "country_key", features)
    neighbours = find_nearest_neighbours(vectors, n_peers)
    return neighbours.toDF("country_key", "peer_rank", "peer_key", "distance")


def find_currency_blocs(
    daily: DataFrame, years: range, tolerance_pct: float = 0.5
) -> DataFrame:
    """Group currencies whose yearly changes are within tolerance, directly or transitively."""
    changes = [
        percent_change(
            _value_in_year("fx_rate", year), _value_in_year("fx_rate", year - 1)
        )
        for year in years[1:]
    ]
    vectors = _build_feature_vectors(yearly_rates(daily), "currency_code", changes)
    members = cluster_by_distance(vectors, len(changes), tolerance_pct)
    blocs = members.groupBy("group").agg(
        F.min("id").alias("bloc_code"), count("*").alias("bloc_size")
    )
    labelled = salted_join(members, blocs, ["group"], "inner", spread_by="id")
    return labelled.select(col("id").alias("currency_code"), "bloc_code", "bloc_size")


def cluster_economies(
    facts: DataFrame, n_clusters: int = 4, min_years: int = 3
) -> DataFrame:
    """Cluster countries by their median growth, inflation and yearly exchange rate change."""
    sources = {
        "median_gdp": "gdp_growth_pct",
        "median_inflation": "inflation_rate_pct",
        "median_change": "change",
    }
    histories = (
        with_rate_change(facts)
        .groupBy("country_key")
        .agg(
            *(
                sort_array(collect_list(source)).alias(name)
                for name, source in sources.items()
            )
        )
        .filter(least(*map(size, sources)) >= min_years)
    )
    medians = histories.withColumns({name: array_median(name) for name in sources})
    return with_cluster(materialize(medians), list(sources), n_clusters)


def _value_in_year(value_col: str, year: int) -> Column:
    return F.max(when(col("year") == year, col(value_col)))


def _build_feature_vectors(
    df: DataFrame, key: str, features: list[Column]
) -> DataFrame:
    """Return an `id` and feature vector (`point`) per key, dropping vectors that contain nulls."""
    points = df.groupBy(col(key).alias("id")).agg(array(*features).alias("point"))
    return points.filter(forall("point", lambda x: x.isNotNull()))
