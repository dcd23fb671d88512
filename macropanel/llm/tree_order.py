"""Distributed preorder traversal of trees of any size and shape; no tree has to fit in one task."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from macropanel.operators.ordering import with_lag
from macropanel.operators.skew import broadcast_if_small, detect_skewed_keys
from macropanel.session import materialize, temporary_tables

_JUMPS_PER_PASS = 3


def compute_preorder(nodes: DataFrame) -> DataFrame:
    """Return each `node` and its preorder `position`: 0 for the root, with children in id order.

    `nodes` has non-negative ids in `node` and `parent` (null for a root), plus `tree_size`. An
    Euler tour enters and exits every node once, and each step points to its predecessor. Pointer
    jumping counts the nodes entered so far, with each pass quadrupling the distance covered
    (Tarjan and Vishkin, 1985). Once a tree's tour is covered, it is excluded from later passes.
    """
    with temporary_tables(nodes.sparkSession) as persist:
        steps, finished, jump_distance = materialize(_build_euler_tour(nodes)), [], 1
        while not steps.isEmpty():
            predecessors = broadcast_if_small(
                steps.selectExpr(
                    "step AS before", "before AS further", "entered AS more"
                )
            )
            for _ in range(_JUMPS_PER_PASS):
                steps = steps.join(predecessors, "before", "left").selectExpr(
                    "step",
                    "IF(further >= 0, further, -1 - step) AS before",
                    "entered + zeroifnull(more) AS entered",
                    "tree_size",
                )
            steps, jump_distance = materialize(steps), jump_distance * (
                _JUMPS_PER_PASS + 1
            )
            is_covered = 2 * col("tree_size") <= jump_distance
            finished.append(steps.filter(is_covered))
            steps = steps.filter(~is_covered)
        entry_steps = reduce(DataFrame.unionByName, finished, steps).filter(
            "step % 2 = 0"
        )
        return persist(
            entry_steps.selectExpr("step DIV 2 AS node", "entered - 1 AS position")
        )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour, where step `2 * node` enters a node and `2 * node + 1` exits it.

    Steps with no predecessor get a unique negative sentinel in `before` to avoid a hot join key.
    """
    nodes = nodes.select("node", "parent", "tree_size")
    children = nodes.dropna(subset="parent")
    skewed_keys = detect_skewed_keys(children, ["parent"])
    siblings = with_lag(children, ["parent"], ["node"], "node", "elder", skewed_keys)
    entry_steps = siblings.unionByName(
        nodes.filter("parent IS NULL"), allowMissingColumns=True
    )
    last_children = children.groupBy(col("parent").alias("node")).agg(
        F.max("node").alias("child")
    )
    exit_steps = nodes.join(last_children, "node", "left").selectExpr(
        "2 * node + 1", "coalesce(2 * child + 1, 2 * node)", "0L", "tree_size"
    )
    return entry_steps.selectExpr(
        "2 * node AS step",
        "coalesce(2 * elder + 1, 2 * parent, -1 - 2 * node) AS before",
        "1L AS entered",
        "tree_size",
    ).union(exit_steps)
