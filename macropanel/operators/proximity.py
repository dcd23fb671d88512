"""Exact single-linkage clustering by Chebyshev distance, without enumerating all point pairs.

Points are bucketed into grid cells whose side equals the distance threshold. All points in a cell
are linked and form one graph node, and edges can only connect adjacent cells. Most adjacent pairs
are resolved by comparing their extreme points. Unresolved pairs that are not already in the same
connected component are bisected repeatedly, pruning halves whose bounding boxes are too far apart.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from macropanel.operators.components import connected_components, relabel, relabel_edges
from macropanel.operators.skew import (
    repartition_small_input,
    salted_join,
    broadcast_or_salted_join,
)
from macropanel.session import materialize, temporary_tables

# Most cell index prefixes shorter than this are occupied, so checking them would prune little.
_UNCHECKED_AXES = 4
# Switch to brute-force comparison once either side has at most this many points.
_FEW_POINTS = 64


def cluster_by_distance(
    points: DataFrame, dimensions: int, distance: float
) -> DataFrame:
    """Assign a cluster `group` to each `id` by its `point`, an array of `dimensions` finite doubles.

    Two points are linked if no coordinate differs by more than `distance`.
    """
    with temporary_tables(points.sparkSession) as keep_result:
        cell = _grid_cell("point", distance).alias("cube")
        points = materialize(points.select("id", "point", cell))
        cells = materialize(_summarise_bounds(points, ["cube"], dimensions))
        pairs = materialize(_candidate_pairs(cells, dimensions, distance))

        labels = connected_components(pairs.filter("proven"))
        clusters = relabel(
            cells.selectExpr("cube", "name AS group"), "group", labels, "cube"
        )
        unresolved_pairs = relabel_edges(pairs.filter("NOT proven"), labels)
        if not unresolved_pairs.isEmpty():
            linked_pairs = _find_linked_pairs(
                unresolved_pairs, points, dimensions, distance
            )
            clusters = relabel(
                clusters, "group", connected_components(linked_pairs), "cube"
            )
        assignments = salted_join(points, clusters, ["cube"], "inner", spread_by="id")
        return keep_result(assignments.select("id", "group"))


def _grid_cell(point: str, distance: float) -> Column:
    """Return the grid cell indices of `point`, as doubles to avoid integer overflow.

    The grid has a cell centred on zero, where points tend to concentrate.
    """

    def cell_index(coordinate: Column) -> Column:
        scaled = coordinate / distance + 0.5
        return when(F.abs(scaled) < 2.0**52, floor(scaled)).otherwise(scaled)

    return transform(point, cell_index)


def _any_within_distance(
    point: Column, candidates: Column, dimensions: int, distance: float
) -> Column:
    def is_within_distance(candidate: Column) -> Column:
        differences = (
            F.abs(point[axis] - candidate[axis]) for axis in range(dimensions)
        )
        return greatest(lit(0.0), *differences) <= distance

    return exists(candidates, is_within_distance)


def _summarise_bounds(
    points: DataFrame, group_keys: list[str], dimensions: int
) -> DataFrame:
    """Aggregate each group's `name` (minimum id), `size` and `lowest`/`highest` point per axis."""
    sort_keys = [struct(col("point")[axis], "id") for axis in range(dimensions)]
    return points.groupBy(group_keys).agg(
        F.min("id").alias("name"),
        count("*").alias("size"),
        array(*(min_by("point", sort_key) for sort_key in sort_keys)).alias("lowest"),
        array(*(max_by("point", sort_key) for sort_key in sort_keys)).alias("highest"),
    )


def _cell_hash(num_axes: int) -> Column:
    """Hash the cell's first `num_axes` indices. A collision only costs an extra comparison."""
    return reduce(xxhash64, (col("cube")[axis] for axis in range(num_axes)), lit(0))


def _adjacent_cells(cells: DataFrame, dimensions: int) -> DataFrame:
    """Pair each cell with the `digest` of every possibly occupied neighbour that sorts after it.

    Neighbour indices are built one axis at a time, pruning prefixes that match no occupied cell.
    """
    neighbours = repartition_small_input(cells.select("cube"), "cube")
    neighbours = neighbours.withColumns({"digest": _cell_hash(0), "later": lit(False)})
    for axis in range(dimensions):
        if axis >= _UNCHECKED_AXES:
            prefixes = cells.select(_cell_hash(axis).alias("digest"))
            neighbours = salted_join(
                neighbours,
                prefixes.distinct(),
                ["digest"],
                "inner",
                spread_by="cube",
                census=prefixes,
            )
        # The first non-zero offset must be positive, so that each pair is generated only once.
        offsets = sequence(when(col("later"), -1).otherwise(0), lit(1))
        neighbours = neighbours.withColumn("step", explode(offsets)).select(
            "cube",
            xxhash64("digest", col("cube")[axis] + col("step")).alias("digest"),
            (col("later") | (col("step") == 1)).alias("later"),
        )
    return neighbours.filter("later")


def _axis_bound(summary_col: str, bound: str, axis: Column | int) -> Column:
    return col(f"{summary_col}.{bound}")[axis][axis]


def _boxes_within_distance(dimensions: int, distance: float) -> Column:
    """Check whether the `here` and `there` bounding boxes are within `distance` on every axis."""
    gaps = (
        _axis_bound(left, "lowest", axis) - _axis_bound(right, "highest", axis)
        for axis in range(dimensions)
        for left, right in (("here", "there"), ("there", "here"))
    )
    return greatest(*gaps) <= distance


def _extremes_within_distance(dimensions: int, distance: float) -> Column:
    """Check whether any extreme point of `here` is within `distance` of one of `there`."""

    def extreme_points(summary_col: str) -> Column:
        return array_distinct(concat(f"{summary_col}.lowest", f"{summary_col}.highest"))

    candidates = extreme_points("there")
    return exists(
        extreme_points("here"),
        lambda point: _any_within_distance(point, candidates, dimensions, distance),
    )


def _candidate_pairs(cells: DataFrame, dimensions: int, distance: float) -> DataFrame:
    """Return adjacent cell pairs with bounding boxes in range; `proven` flags a confirmed link."""
    summary = struct(*cells.columns)
    return (
        _adjacent_cells(cells, dimensions)
        .join(
            cells.select(
                _cell_hash(dimensions).alias("digest"), summary.alias("there")
            ),
            "digest",
        )
        .join(cells.select("cube", summary.alias("here")), "cube")
        .filter(_boxes_within_distance(dimensions, distance))
        .select(
            col("here.name").alias("a"),
            col("there.name").alias("b"),
            array("cube", "there.cube").alias("cubes"),
            _extremes_within_distance(dimensions, distance).alias("proven"),
        )
    )


def _find_linked_pairs(
    pairs: DataFrame, points: DataFrame, dimensions: int, distance: float
) -> DataFrame:
    """Return the (`a`, `b`) pairs whose cells have points within `distance` of each other.

    Each `case` is a subproblem with points on two sides. An iteration resolves it by bounding
    boxes, extreme points or, if one side is small, brute force. Otherwise both sides are bisected,
    giving four new subproblems.
    """
    subproblem_key = ["a", "b", "case"]
    sides = pairs.selectExpr(
        "a", "b", "xxhash64(cubes) AS case", "posexplode(cubes) (side, cube)"
    )
    pending = salted_join(points, sides, ["cube"], "inner", spread_by="id")
    pending = materialize(pending.select(*subproblem_key, "side", "id", "point"))
    linked_pairs = pairs.select("a", "b").limit(0)
    while not pending.isEmpty():
        subproblems = materialize(
            _candidate_subproblems(pending, subproblem_key, dimensions, distance)
        )
        confirmed = subproblems.filter("proven").select("a", "b")
        unresolved = subproblems.join(confirmed, ["a", "b"], "left_anti")
        pending = broadcast_or_salted_join(
            pending, unresolved, subproblem_key, "inner", spread_by="id"
        )

        small_sides = pending.filter("side = small_side").groupBy(subproblem_key)
        small_sides = small_sides.agg(collect_list("point").alias("few"))
        candidates = salted_join(
            pending.filter("side != small_side"),
            small_sides,
            subproblem_key,
            "inner",
            spread_by="id",
        )
        matches = candidates.filter(
            _any_within_distance(col("point"), col("few"), dimensions, distance)
        )
        linked_pairs = materialize(
            matches.select("a", "b").union(confirmed).union(linked_pairs).distinct()
        )

        side = col("side")
        opposite_half = col("beside")
        half = (col("point")[col("axis")] > col("cuts")[side]).cast("int")
        child_index = when(side == 0, 2 * half + opposite_half).otherwise(
            2 * opposite_half + half
        )
        pending = materialize(
            pending.filter("small_side IS NULL")
            .withColumn("beside", explode(lit([0, 1])))
            .select(
                "a",
                "b",
                xxhash64("case", child_index).alias("case"),
                "side",
                "id",
                "point",
            )
        )
    return linked_pairs


def _candidate_subproblems(
    points: DataFrame, subproblem_key: list[str], dimensions: int, distance: float
) -> DataFrame:
    """Return subproblems that may contain a link, with `proven`, `small_side` and a split `axis`.

    The split axis is the one with the largest possible distance between points on opposite sides.
    """
    bounds = _summarise_bounds(points, [*subproblem_key, "side"], dimensions)
    left_bounds, right_bounds = (
        bounds.filter(col("side") == side).select(
            *subproblem_key, struct("*").alias(name)
        )
        for side, name in enumerate(("here", "there"))
    )
    spans = (
        struct(
            (
                _axis_bound(left, "highest", axis) - _axis_bound(right, "lowest", axis)
            ).alias("span"),
            lit(axis).alias("axis"),
        )
        for axis in range(dimensions)
        for left, right in (("here", "there"), ("there", "here"))
    )

    def split_threshold(summary_col: str) -> Column:
        """Return the midpoint, or the lower bound if it rounds up between adjacent doubles."""
        low, high = (
            _axis_bound(summary_col, bound, col("axis"))
            for bound in ("lowest", "highest")
        )
        return when((low + high) / 2 < high, (low + high) / 2).otherwise(low)

    small_side = when(col("here.size") <= _FEW_POINTS, 0)
    return (
        left_bounds.join(right_bounds, subproblem_key)
        .filter(_boxes_within_distance(dimensions, distance))
        .withColumn("axis", greatest(*spans)["axis"])
        .select(
            *subproblem_key,
            _extremes_within_distance(dimensions, distance).alias("proven"),
            small_side.when(col("there.size") <= _FEW_POINTS, 1).alias("small_side"),
            "axis",
            array(split_threshold("here"), split_threshold("there")).alias("cuts"),
        )
    )
