"""Nearest neighbour search by Euclidean distance.

Points are sorted along a space-filling curve and split into equal-sized blocks, so dense regions
get more blocks. The approximate search compares points within the blocks of several randomly
rotated curves. The exact search also checks every block whose bounding box is within range.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    size,
    struct,
)

from macropanel.operators.ordering import with_position
from macropanel.operators.skew import repartition_small_input, broadcast_or_salted_join
from macropanel.session import materialize, temporary_tables

_CURVE_BITS = 24
_CURVES_PER_PASS = 12
_BOX_TREE_FANOUT = 16
# SQL templates for the per-axis distance from a point `x` to a point `y` and to a bounding box.
_POINT_AXIS_DELTA_SQL = "x{0} - y{0}"
_BOX_AXIS_DELTA_SQL = "greatest(low_x{0} - x{0}, x{0} - high_x{0}, 0)"


def find_nearest_neighbours(
    points: DataFrame, k: int, tolerance: float = 0.05, block_rows: int = 512
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours for each `id` and its `point`.

    Each result row has a `rank`, `neighbour` and exact `distance`. Curves are added until the
    fraction of neighbours first found by the later half of them is at most `tolerance`. The
    fraction of true neighbours still missed is then smaller than that.
    """

    def find_block_knn(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        n_neighbours = min(k, len(block) - 1)
        axes = (
            block["point"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).T
        )
        sq_distances = sum((axis[:, None] - axis) ** 2 for axis in axes)
        np.fill_diagonal(sq_distances, np.nan)
        indices = np.argpartition(sq_distances, n_neighbours - 1, axis=1)[
            :, :n_neighbours
        ]
        return pa.table(
            {
                "id": ids.repeat(n_neighbours),
                "neighbour": ids[indices].ravel(),
                "distance": np.sqrt(
                    np.take_along_axis(sq_distances, indices, axis=1)
                ).ravel(),
                "curve": block["curve"].to_numpy().repeat(n_neighbours),
            }
        )

    def rank_by_distance(*tiebreakers: str) -> Column:
        window = Window.partitionBy("id").orderBy("distance", *tiebreakers)
        return row_number().over(window).alias("rank")

    spark = points.sparkSession
    schema = "id long, neighbour long, distance double, curve int"
    with temporary_tables(spark) as keep_result:
        points = materialize(points.selectExpr("id", "point", "0 AS space"))
        top_k, n_curves, recent_fraction = (
            spark.createDataFrame([], schema).limit(0),
            0,
            1.0,
        )
        while recent_fraction > tolerance:
            curves = range(n_curves, n_curves := n_curves + _CURVES_PER_PASS)
            blocks = repartition_small_input(
                _assign_blocks(points, curves, max(block_rows, k + 1)), "block"
            )
            candidates = (
                blocks.groupBy("block")
                .applyInArrow(find_block_knn, schema)
                .union(top_k)
            )
            pairs = candidates.groupBy("id", "neighbour", "distance").agg(
                F.min("curve").alias("curve")
            )
            ranked = pairs.select("*", rank_by_distance("curve", "neighbour"))
            top_k = materialize(ranked.filter(col("rank") <= k).drop("rank"))
            is_recent = (col("curve") >= n_curves // 2).cast("int")
            recent_fraction = top_k.agg(avg(is_recent)).first()[0] or 0.0
        return keep_result(
            top_k.select("id", rank_by_distance("neighbour"), "neighbour", "distance")
        )


def find_nearest_within_radius(
    points: DataFrame, radius: float, block_rows: int = 32
) -> DataFrame:
    """Find the exact nearest `neighbour` and its `distance` for each `id` with one in `radius`.

    Only points in the same `space` are compared. Searching a point's own block gives an upper bound
    on the distance, which is then used to prune a top-down traversal of the bounding box tree.
    """
    with temporary_tables(points.sparkSession) as keep_result:
        points = materialize(points.select("id", "point", "space"))
        axes = range(_count_dimensions(points))
        # The joins generate much faster code with coordinates as scalar columns than as an array.
        coordinates = {f"x{axis}": col("point")[axis] for axis in axes}
        blocks = _assign_blocks(points, range(1), block_rows).withColumns(coordinates)
        blocks = blocks.select("id", "space", "block", *coordinates)
        members = blocks.toDF(
            "neighbour", "space", "block", *(f"y{axis}" for axis in axes)
        )

        def l2_norm(delta_sql: str) -> Column:
            return expr(
                f"sqrt({' + '.join(f'pow({delta_sql.format(axis)}, 2)' for axis in axes)})"
            )

        def select_nearest(pairs: DataFrame) -> DataFrame:
            best = pairs.groupBy("id").agg(
                F.min(struct("distance", "neighbour")).alias("best")
            )
            return best.select("id", "best.neighbour", "best.distance")

        def find_candidates(queries: DataFrame) -> DataFrame:
            pairs = repartition_small_input(queries).join(members, ["space", "block"])
            pairs = pairs.withColumn("distance", l2_norm(_POINT_AXIS_DELTA_SQL))
            pairs = pairs.filter("id != neighbour AND distance < bound")
            return pairs.select("id", "neighbour", "distance")

        limit = lit(math.nextafter(radius, math.inf))
        block_nearest = materialize(
            select_nearest(find_candidates(blocks.withColumn("bound", limit)))
        )
        queries = blocks.join(block_nearest, "id", "left")
        queries = queries.withColumns(
            {"bound": coalesce("distance", limit), "block": expr("0L")}
        )
        for boxes in _build_bounding_box_levels(blocks, ["space", *coordinates]):
            frontier = repartition_small_input(
                queries.withColumnRenamed("block", "parent")
            )
            queries = broadcast_or_salted_join(
                frontier, boxes, ["parent"], "inner", spread_by="id"
            )
            queries = queries.filter("space BETWEEN low_space AND high_space")
            queries = queries.filter(l2_norm(_BOX_AXIS_DELTA_SQL) < col("bound"))
            queries = materialize(
                queries.select("id", "space", "bound", "block", *coordinates)
            )
        return keep_result(
            select_nearest(find_candidates(queries).union(block_nearest))
        )


def _count_dimensions(points: DataFrame) -> int:
    return points.agg(F.max(size("point"))).first()[0] or 1


def _assign_blocks(points: DataFrame, curves: range, block_rows: int) -> DataFrame:
    """Assign each point, once per `curve`, to a `block` of `block_rows` to twice as many points."""
    axes = range(_count_dimensions(points))
    quartile_exprs = (
        approx_percentile(col("point")[axis], [0.25, 0.5, 0.75]) for axis in axes
    )
    n_points, *quartiles = points.agg(count("*"), *quartile_exprs).first()
    q1, centre, q3 = np.array(quartiles if n_points else [[0.0] * 3]).T
    scale = np.linalg.norm(q3 - q1) or 1.0

    cell_exprs = (
        f"{curve}, {_grid_cell_sql(curve, centre, scale)}" for curve in curves
    )
    with_cells = repartition_small_input(points).selectExpr(
        "*", f"stack({len(curves)}, {', '.join(cell_exprs)}) AS (curve, cell)"
    )
    # Build the Z-order key by interleaving the bits of all axes, most significant first.
    digit_sql = " + ".join(
        f"shiftleft(bigint(bit_get(cell[{axis}], bit)), {axis})" for axis in axes
    )
    z_order = expr(f"transform(sequence({_CURVE_BITS}, 0), bit -> {digit_sql})")
    encoded = materialize(with_cells.withColumn("place", z_order).drop("cell"))
    ordered = with_position(
        encoded, ["curve", "space", "place", "point", "id"], "position", 0
    )

    n_blocks = max(1, n_points // block_rows)
    block_sql = f"least(position % {max(1, n_points)} DIV {block_rows}, {n_blocks - 1})"
    return ordered.selectExpr(
        *points.columns, "curve", f"curve * {n_blocks}L + {block_sql} AS block"
    )


def _grid_cell_sql(curve: int, centre: np.ndarray, scale: float) -> str:
    """Build the SQL expression for a point's grid cell, with scaling that is robust to outliers.

    Curve 0 is axis-aligned, which keeps bounding boxes tight. The other curves are randomly rotated
    and shifted.
    """
    rng = np.random.default_rng(curve)
    n_dims = len(centre)
    directions = (
        np.linalg.qr(rng.standard_normal((n_dims, n_dims))).Q
        if curve
        else np.eye(n_dims)
    )
    shifts = rng.random(n_dims) if curve else np.zeros(n_dims)

    def build_index_sql(direction: np.ndarray, shift: float) -> str:
        projection = " + ".join(
            f"{weight}D * point[{axis}]" for axis, weight in enumerate(direction)
        )
        normalized = (
            f"atan({projection} - ({direction @ centre}D)) / pi() + {0.5 + shift}D"
        )
        return f"bigint(({normalized}) * {2**_CURVE_BITS})"

    return f"array({', '.join(map(build_index_sql, directions / scale, shifts))})"


def _build_bounding_box_levels(blocks: DataFrame, axes: list[str]) -> list[DataFrame]:
    """Build the bounding box tree over consecutive blocks, with `parent` links, top level first."""
    aggs = {"low": F.min, "high": F.max}
    bounds = [
        aggs[side](f"{side}_{axis}").alias(f"{side}_{axis}")
        for side in aggs
        for axis in axes
    ]
    parent = floor(col("block") / _BOX_TREE_FANOUT)
    levels = []
    level = blocks.withColumns(
        {f"{side}_{axis}": col(axis) for side in aggs for axis in axes}
    )
    level = level.withColumnRenamed("block", "parent")
    while not levels or level.count() > _BOX_TREE_FANOUT:
        boxes = level.groupBy(col("parent").alias("block")).agg(*bounds)
        level = materialize(boxes.withColumn("parent", parent))
        levels.insert(0, level)
    return levels
