"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from macropanel.operators.skew import broadcast_or_salted_join
from macropanel.session import materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in columns `a` and `b`, with its component's minimum node as `label`.

    Each iteration merges every node into the one with the minimum hash within two hops, which
    shrinks any graph, long chains included, by a constant factor (Lacki, Mirrokni and Wlodarczyk,
    "Connected components at scale via local contractions", 2018). It repeats until no edges remain.
    """
    with temporary_tables(edges.sparkSession) as keep_result:
        merges = []
        edges = materialize(edges.select("a", "b"))
        while not edges.isEmpty():
            merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
            edges = materialize(relabel_edges(edges, merges[-1]).distinct())
        if not merges:
            return keep_result(edges.toDF("node", "label"))

        labels = merges.pop()
        for merge in reversed(merges):
            labels = materialize(relabel(merge, "label", labels, spread_by="node"))
        min_nodes = materialize(
            labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
        )
        return keep_result(relabel(labels, "label", min_nodes, spread_by="node"))


def relabel(df: DataFrame, column: str, labels: DataFrame, spread_by: str) -> DataFrame:
    """Replace each node in `column` with its label from the materialised `labels`, if present."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = broadcast_or_salted_join(df, lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints `a` and `b` with their labels and drop self-loops."""
    relabelled = relabel(
        relabel(edges, "a", labels, spread_by="b"), "b", labels, spread_by="a"
    )
    sorted_endpoints = {"a": least("a", "b"), "b": greatest("a", "b")}
    return relabelled.filter(col("a") != col("b")).withColumns(sorted_endpoints)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def label_by_min_hash(candidates: DataFrame) -> DataFrame:
        ranked = (
            struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("node"))
            for column in ("node", "label")
        )
        return candidates.groupBy("node").agg(
            F.min(least(*ranked))["node"].alias("label")
        )

    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, label)")
    one_hop_labels = materialize(label_by_min_hash(neighbours))
    return label_by_min_hash(
        relabel(neighbours, "label", one_hop_labels, spread_by="node")
    )
