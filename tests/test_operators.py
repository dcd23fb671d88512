"""Compare the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from macropanel.operators import as_of, kmeans, proximity
from macropanel.operators.components import connected_components
from macropanel.operators.medians import compute_exact_medians
from macropanel.operators.neighbours import (
    find_nearest_neighbours,
    find_nearest_within_radius,
)
from macropanel.operators.ordering import with_preceding_count, with_position, with_lag
from macropanel.operators.regression import fit_linear
from macropanel.operators.skew import (
    GROUP_LIMIT_SETTING,
    detect_skewed_keys,
    salted_join,
    split_and_sample,
)
from macropanel.session import materialize
from tests.support import assert_good_clusters, configured, tuples


def build_points_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": range(len(points)), "point": points.tolist()})
    )


def group_by_label(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(adjacency: np.ndarray) -> set[frozenset]:
    reachable = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = (reachable.astype(float) @ reachable) > 0
    return {frozenset(row.nonzero()[0].tolist()) for row in reachable}


@pytest.fixture
def skewed(spark):
    """Yield 300,000 rows: one third with a null key, the rest in groups of at most ten."""
    key = when(col("id") % 3 > 0, floor(col("id") / 10))
    with configured(spark, {GROUP_LIMIT_SETTING: "10000"}):
        yield spark.range(300_000).withColumn("key", key)


def test_skew_detection_flags_only_hot_key(spark, skewed):
    hot_rows = skewed.where(detect_skewed_keys(skewed, ["key"]))
    assert tuples(hot_rows.select("key").distinct()) == [(None,)]
    assert detect_skewed_keys(skewed, ["id"]) is None


def test_split_and_sample_keeps_all_matching_rows_and_samples_the_rest(skewed):
    matched, sample = split_and_sample(skewed, col("id") % 100 == 1)
    assert tuples(matched) == tuples(skewed.where("id % 100 = 1"))
    assert sample.rows.count() < 2000
    hot_rows = skewed.where(detect_skewed_keys(sample.rows, ["key"], sample.weight))
    assert tuples(hot_rows.select("key").distinct()) == [(None,)]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, skewed):
    df = skewed.fillna({"key": -1})
    lookup = spark.range(-1, 20_000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, conf):
        joined = salted_join(df, lookup, ["key"], "left", spread_by="id")
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        assert max_partition_rows < 300_000 / 5
        assert joined.count() == 300_000
        assert joined.exceptAll(df.join(lookup, "key", "left")).isEmpty()


def test_as_of_join_partitions_skewed_series_by_day(spark, skewed, monkeypatch):
    series = skewed.withColumn("moment", timestamp_seconds(floor(col("id") / 4) * 200))
    events = series.select(
        "key", "moment", (F.hash("id") % 9000 + col("id")).alias("value")
    )
    probes = series.where("id % 5 = 0").select("key", "moment", "id")
    captured_dfs = []
    monkeypatch.setattr(
        as_of, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = as_of.as_of_join_max(events, probes, "key")
        partition_sizes = (
            captured_dfs[0].where("key IS NULL").groupBy(spark_partition_id()).count()
        )
        assert partition_sizes.agg(F.max("count") / F.sum("count")).first()[0] < 1 / 4

    running_max = expr("max(value) OVER (PARTITION BY key ORDER BY moment)")
    expected = {
        row[:2]: row["value"]
        for row in events.withColumn("value", running_max).collect()
    }
    assert tuples(result) == [(*probe, expected[probe[:2]]) for probe in tuples(probes)]


def test_skew_path_matches_standard_window(skewed):
    def with_lag_and_count(is_skewed):
        df = with_lag(skewed, ["key"], ["id"], "id", "previous", is_skewed)
        return with_preceding_count(
            df, ["key"], ["id"], col("id") % 7 == 0, "sevens", is_skewed
        )

    result = with_lag_and_count(col("key").isNull() | (col("key") < 3))
    assert (
        result.count() == 300_000
        and result.exceptAll(with_lag_and_count(None)).isEmpty()
    )


def test_positions_are_consecutive_across_partitions(spark, as_at_scale):
    values = random.Random(0).sample(range(-(10**12), 10**12), 500)
    numbered = with_position(
        spark.createDataFrame(pa.table({"v": values})), [desc("v")], "n", 100
    )
    assert tuples(numbered.select("n", "v")) == list(
        enumerate(sorted(values, reverse=True), 100)
    )


@pytest.mark.parametrize("limit", ["100", "1000000"])
def test_medians_are_exact(spark, limit):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tails": rng.standard_cauchy(40_000),
        "odd count": rng.normal(size=20_001),
        "mostly zero": rng.normal(size=9_000) * (rng.random(9_000) < 0.3),
        "just above a tie": np.concatenate([np.zeros(9_999), rng.random(10_001)]),
        "just below a tie": np.concatenate([rng.random(10_000), np.ones(10_000)]),
        "between two ties": np.repeat([1.0, 2.0], 5_000),
        "two far halves": np.concatenate([rng.random(6_000), 1e9 + rng.random(6_000)]),
        **{
            f"of {size}": rng.normal(size=size)
            for size in (1, 2, 3, 4, 999, 1000, 1500)
        },
    }
    pdf = pd.DataFrame([(k, v) for k in groups for v in groups[k]], columns=["k", "v"])
    with configured(spark, {GROUP_LIMIT_SETTING: limit}):
        medians = compute_exact_medians(
            spark.createDataFrame(pa.table(pdf)), "k", "v", max_rows=40_000
        )
        assert dict(medians.collect()) == {
            k: statistics.median(v) for k, v in groups.items()
        }


@pytest.mark.parametrize("limit", ["40", "100000"])
def test_connected_components_on_chain_star_and_random_graphs(spark, limit):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 300)]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)] + [
        (0, 1),
        (1, 0),
    ]
    adjacency = np.zeros((400, 400), dtype=bool)
    adjacency[tuple(zip(*edges))] = True
    with configured(spark, {GROUP_LIMIT_SETTING: limit}):
        labels = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    assert group_by_label(labels) == {
        group for group in find_connected_components(adjacency) if len(group) > 1
    }
    assert {label for _, label in labels} == set(map(min, group_by_label(labels)))


def test_distance_clustering_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_FEW_POINTS", 2)
    rng = np.random.default_rng(0)
    # Two diagonally adjacent grid cells, linked only by points that are not extreme on any axis.
    offsets = np.array(
        [[0.24, -0.24, 0.1, 0.1], [-0.24, 0.24, -0.1, -0.1], [0.1, 0.1, 0, 0]]
    )
    diagonal_cells = 100 + np.concatenate([offsets, [0.5, 0.5, 0, 0] - offsets])
    at_threshold = 50.25 + np.array(
        [[0, 0, 0, 0], [0.5, 0.5, -0.5, 0], [1.0000001, 0.5, -0.5, 0]]
    )
    near_duplicates = rng.normal(0, 1e-14, (150, 4))
    points = np.concatenate(
        [
            rng.normal(0, 1.2, (500, 4)),
            near_duplicates,
            diagonal_cells,
            at_threshold,
            [[1e300] * 4],
        ]
    )

    result = proximity.cluster_by_distance(
        build_points_df(spark, points), dimensions=4, distance=0.5
    )
    expected = find_connected_components(
        np.abs(points[:, None] - points).max(axis=2) <= 0.5
    )
    assert frozenset(range(650, 656)) in expected
    assert group_by_label(result.collect()) == expected


@pytest.mark.parametrize("bridged", [False, True])
def test_dense_adjacent_cells_merge_only_when_a_pair_is_within_distance(spark, bridged):
    x_coords = np.random.default_rng(0).uniform(-0.24, 0.24, (2, 3000))
    # Parallel lines whose bounding boxes are within the distance threshold but whose points are not.
    line_a, line_b = (
        np.column_stack([x, -x]) + shift for x, shift in zip(x_coords, (0, 0.505))
    )
    points = np.concatenate(
        [line_a, line_b, np.tile([0.108, -0.092], (int(bridged), 1))]
    )
    result = proximity.cluster_by_distance(
        build_points_df(spark, points), dimensions=2, distance=0.5
    )
    expected = [range(6001)] if bridged else [range(3000), range(3000, 6000)]
    assert group_by_label(result.collect()) == set(map(frozenset, expected))


def test_nearest_within_radius_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.standard_t(3, (1500, 5)), np.ones((300, 5))])
    ids = np.arange(len(points))
    points_df = build_points_df(spark, points).withColumn("space", col("id") % 3)
    result = (
        find_nearest_within_radius(points_df, radius=1.0, block_rows=4)
        .orderBy("id")
        .toPandas()
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[(ids[:, None] == ids) | (ids[:, None] % 3 != ids % 3)] = np.inf
    assert 500 < len(result) < 1500
    assert result["id"].tolist() == ids[distances.min(axis=1) <= 1].tolist()
    np.testing.assert_allclose(result["distance"], distances.min(axis=1)[result["id"]])
    np.testing.assert_allclose(
        result["distance"], distances[result["id"], result["neighbour"]]
    )


@pytest.mark.parametrize(("block_rows", "recall"), [(2000, 1), (40, 0.97)])
def test_nearest_neighbour_recall_with_duplicates_and_outliers(
    spark, block_rows, recall
):
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [rng.standard_t(3, (1200, 10)), np.ones((600, 10)), np.zeros((3, 10))]
    )
    result = find_nearest_neighbours(
        build_points_df(spark, points), 5, block_rows=block_rows
    ).toPandas()
    result = result.sort_values(["id", "rank"])

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert result["rank"].tolist() == [1, 2, 3, 4, 5] * len(points)
    assert (result["id"] != result["neighbour"]).all()
    assert not result.duplicated(["id", "neighbour"]).any()
    np.testing.assert_allclose(
        result["distance"], distances[result["id"], result["neighbour"]]
    )
    in_top_k = result["distance"] <= np.sort(distances, axis=1)[result["id"], 5] + 1e-9
    assert in_top_k.groupby(result["id"] < 1200).mean().min() >= recall


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark, size):
    result = find_nearest_neighbours(build_points_df(spark, np.eye(3)[:size]), 5)
    expected = [(i, j) for i in range(size) for j in range(size) if i != j]
    assert tuples(result.select("id", "neighbour")) == expected


@pytest.mark.parametrize("case", ["heavy tails", "one giant outlier", "mostly copies"])
def test_kmeans_is_near_optimal(spark, case):
    rng = np.random.default_rng(0)
    points = {
        "heavy tails": rng.standard_t(1.5, (3000, 2)),
        "one giant outlier": np.concatenate([rng.normal(size=(3000, 2)), [[1e6, 1e6]]]),
        "mostly copies": np.concatenate(
            [np.ones((2900, 2)), rng.normal(size=(100, 2))]
        ),
    }[case]
    table = pa.table({"id": range(len(points)), "x": points[:, 0], "y": points[:, 1]})
    df = materialize(spark.createDataFrame(table).withColumn("constant", lit(0.1)))
    clustered = (
        kmeans.with_cluster(df, ["x", "y", "constant"], 4).orderBy("id").toPandas()
    )
    assert_good_clusters(points, clustered["cluster"].to_numpy())


def test_kmeans_raises_when_not_converged(spark):
    df = spark.range(500).selectExpr("sin(id) AS x", "cos(id * id) AS y")
    with pytest.raises(RuntimeError, match="not converged"):
        kmeans.with_cluster(df, ["x", "y"], 4, starts=1, max_passes=1)


def test_regression_matches_numpy_per_segment(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(300, 4)), columns=["x", "z", "y", "w"])
    pdf["part"] = np.arange(300) // 100
    pdf.loc[pdf["part"] == 2, "y"] = None
    df = spark.createDataFrame(pa.table(pdf))
    model = fit_linear(df, ["x", "z"], ["y", "w"], col("part"), ridge=0)
    fitted = df.withColumn("fit", model.predict("w")).toPandas()
    for segment, group in fitted.groupby("part"):
        design_matrix = np.column_stack([np.ones(100), group["x"], group["z"]])
        expected = (
            design_matrix @ np.linalg.lstsq(design_matrix, group["w"])[0]
            if segment < 2
            else 0
        )
        np.testing.assert_allclose(group["fit"], expected, atol=1e-6)
