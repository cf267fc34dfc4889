"""Exact DBSCAN that scales with the number of points rather than the number of neighbour pairs.

Space is divided into grid cells small enough that any two points in a cell are neighbours (Gan and
Tao, "DBSCAN Revisited", 2015). A dense cell, one with at least `min_neighbours` points, contains
only core points and is treated as a single node. Neighbours are counted only for points in sparse
cells. Bounding boxes and extreme points almost always determine whether two dense cells are
connected; the remaining pairs are bisected until one side is small enough to compare directly.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.formulas import double, squared_distance
from regulars.operators.blocks import repartition_if_small
from regulars.operators.components import connected_components
from regulars.operators.joins import join_dimension
from regulars.sources.scratch import materialise

# A box with at most this many points is compared point by point with adjacent boxes.
MAX_PROBE_POINTS = 64


class _GridGeometry:
    """Builds SQL geometry expressions over coordinate columns `x0`, `x1`, ... for a given radius."""

    def __init__(self, dimensions: int, radius: float):
        self.axes = [f"x{i}" for i in range(dimensions)]
        self.radius = double(radius)
        self.reach = math.floor(math.sqrt(dimensions)) + 1
        cell_width = double(radius / math.sqrt(dimensions) * (1 - 1e-6))
        cell_indices = ", ".join(f"floor({axis} / {cell_width})" for axis in self.axes)
        self.cell = f"array({cell_indices})"

    def within(self, left: str, right: str) -> str:
        """Return a predicate for whether the points with these column prefixes are neighbours."""
        distance_sq = squared_distance(
            [left + x for x in self.axes], [right + x for x in self.axes]
        )
        return f"sqrt({distance_sq}) <= {self.radius}"

    def shape(self) -> Column:
        """Aggregate a box's point count, minimum id, bounds and extreme point towards each corner."""
        point = ", ".join(self.axes)
        directions = itertools.product(
            *((f"+{axis}", f"-{axis}") for axis in self.axes)
        )
        corners = [
            f"max(struct({' '.join(terms)} AS reach, {point}))" for terms in directions
        ]
        bounds = ", ".join(
            f"min({x}) AS low_{x}, max({x}) AS high_{x}" for x in self.axes
        )
        extreme_points = f"array({', '.join(corners)}) AS outermost"
        return F.expr(
            f"struct(count(*) AS size, min(id) AS id, {bounds}, {extreme_points}) AS shape"
        )

    def may_touch(self) -> str:
        """Return a predicate for whether the bounding boxes of `a` and `b` are within the radius."""
        gaps = [
            f"greatest(a.low_{x} - b.high_{x}, b.low_{x} - a.high_{x}, 0D)"
            for x in self.axes
        ]
        distance_sq = " + ".join(f"{gap} * {gap}" for gap in gaps)
        return f"sqrt({distance_sq}) <= {self.radius}"

    def surely_touch(self) -> str:
        """Return a predicate for whether any extreme point of `a` is a neighbour of one of `b`."""
        return f"exists(a.outermost, p -> exists(b.outermost, q -> {self.within('p.', 'q.')}))"


def density_clusters(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    radius: float,
    min_neighbours: int,
    light_box: int = MAX_PROBE_POINTS,
) -> DataFrame:
    """Run DBSCAN, assigning each row a `role` ('core', 'border' or 'noise') and a `cluster_id`.

    A core point has at least `min_neighbours` points within `radius`, including itself. A cluster's
    id is its lowest core key, and a border point takes the lowest cluster id among its core
    neighbours. Intended for up to about four dimensions, as the number of adjacent cells grows fast.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    grid = _GridGeometry(len(coordinates), radius)
    cells, assigned = _build_grid(df, key, coordinates, grid, min_neighbours)
    points = _deduplicate_points(assigned, grid)
    pairs = _adjacent_cells(cells, grid, min_neighbours)
    neighbours = _count_sparse_neighbours(points, pairs, grid)
    neighbour_counts = neighbours.groupBy("id").agg(F.sum("count").alias("size"))
    core = (
        cells.select("shape.id", "shape.size")
        .union(neighbour_counts)
        .filter(f"size >= {min_neighbours}")
    )
    core = materialise(core.selectExpr("id AS node"), "core_nodes")
    edges = [
        neighbours.join(core, "node")
        .join(core.toDF("id"), "id")
        .selectExpr("id AS a", "node AS b"),
        *_dense_cell_edges(points, pairs.filter("a_crowded"), grid, light_box),
    ]
    labelled = core.join(
        connected_components(reduce(DataFrame.unionByName, edges)), "node", "left"
    )
    clusters = labelled.selectExpr(
        "node", "nvl(component, node) AS cluster_id", "'core' AS role"
    )
    clusters = materialise(clusters, "clusters")
    border_points = (
        neighbours.join(clusters, "node")
        .groupBy(F.col("id").alias("node"))
        .agg(F.min("cluster_id").alias("cluster_id"), F.lit("border").alias("role"))
        .join(core, "node", "left_anti")
    )
    roles = materialise(clusters.unionByName(border_points), "roles")
    return join_dimension(assigned, roles, "node", spread_by="id").selectExpr(
        f"id AS {key}", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _build_grid(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    grid: _GridGeometry,
    min_neighbours: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty cells, and the points with their assigned cell (`box`) and `node`."""
    axis_exprs = [
        f"double({value}) AS {axis}" for value, axis in zip(coordinates, grid.axes)
    ]
    points = df.selectExpr(f"{key} AS id", *axis_exprs).selectExpr(
        "*", f"{grid.cell} AS at"
    )
    cells = materialise(
        repartition_if_small(points).groupBy("at").agg(grid.shape()), "cells"
    )
    dense_cells = cells.filter(f"shape.size >= {min_neighbours}")
    dense_cells = dense_cells.selectExpr("string(at) AS box", "shape.id AS crowd")
    assigned = join_dimension(
        points.selectExpr("*", "string(at) AS box"), dense_cells, "box", spread_by="id"
    )
    return cells, assigned.selectExpr(
        "id", *grid.axes, "box", "coalesce(crowd, id) AS node"
    )


def _deduplicate_points(points: DataFrame, grid: _GridGeometry) -> DataFrame:
    """Deduplicate identical points in dense cells, recording their count in `copies`."""
    grouped = points.groupBy("box", "node", *grid.axes)
    return materialise(
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "points"
    )


def _adjacent_cells(
    cells: DataFrame, grid: _GridGeometry, min_neighbours: int
) -> DataFrame:
    """Return candidate neighbour cell pairs: all pairs of a sparse cell, and each dense pair once."""
    grid_axes = [f"at{axis}" for axis in range(len(grid.axes))]
    candidates = repartition_if_small(cells).selectExpr("at AS origin", "shape AS a")
    for axis, name in enumerate(grid_axes):
        index_range = (
            f"sequence(origin[{axis}] - {grid.reach}, origin[{axis}] + {grid.reach})"
        )
        candidates = candidates.selectExpr("*", f"explode({index_range}) AS {name}")
    targets = cells.selectExpr(
        "at",
        "shape AS b",
        *(f"at[{axis}] AS {name}" for axis, name in enumerate(grid_axes)),
    )
    pairs = (
        candidates.join(targets, grid_axes)
        .filter(
            f"a.size < {min_neighbours} OR (b.size >= {min_neighbours} AND a.id < b.id)"
        )
        .filter(grid.may_touch())
        .selectExpr(
            "string(origin) AS a_box",
            "string(at) AS b_box",
            "a.id AS a_node",
            "b.id AS b_node",
            "a.size AS a_size",
            "b.size AS b_size",
            f"a.size >= {min_neighbours} AS a_crowded",
            f"a.size >= {min_neighbours} AND {grid.surely_touch()} AS touch",
        )
    )
    return materialise(pairs, "adjacent_cells")


def _join_neighbours(
    points: DataFrame, pairs: DataFrame, grid: _GridGeometry
) -> DataFrame:
    """Join the points in each pair's `a_box` (the small side) to their neighbours in `b_box`."""
    probes = points.selectExpr(
        *(f"{c} AS a_{c}" for c in ("box", "id", "node", *grid.axes))
    )
    targets = materialise(pairs.selectExpr("a_box", "b_box AS box"), "targets")
    probes = materialise(
        join_dimension(probes, targets, "a_box", "a_id", "inner").drop("a_box"),
        "probes",
    )
    candidates = join_dimension(
        repartition_if_small(points), probes, "box", spread_by="id", how="inner"
    )
    return candidates.filter(grid.within("a_", ""))


def _count_sparse_neighbours(
    points: DataFrame, pairs: DataFrame, grid: _GridGeometry
) -> DataFrame:
    """Return the neighbour `count` per `node` for each point `id` in a sparse cell."""
    neighbours = _join_neighbours(points, pairs.filter("NOT a_crowded"), grid)
    counts = neighbours.groupBy(F.col("a_id").alias("id"), "node").agg(
        F.sum("copies").alias("count")
    )
    return materialise(counts, "near")


def _dense_cell_edges(
    points: DataFrame, pairs: DataFrame, grid: _GridGeometry, light_box: int
) -> Iterator[DataFrame]:
    """Yield edges (`a`, `b`) between dense cells connected by a pair of neighbouring points."""
    node_cols = ["a_node", "b_node"]
    while True:
        connected = pairs.filter("touch").select(*node_cols)
        yield connected.toDF("a", "b")
        unresolved = pairs.filter("NOT touch").join(connected, node_cols, "left_anti")
        small_pairs = unresolved.filter(
            f"least(a_size, b_size) <= {light_box}"
        ).selectExpr(
            "if(a_size <= b_size, a_box, b_box) AS a_box",
            "if(a_size <= b_size, b_box, a_box) AS b_box",
        )
        yield _join_neighbours(points, small_pairs, grid).selectExpr(
            "a_node AS a", "node AS b"
        )
        large_pairs = unresolved.filter(f"least(a_size, b_size) > {light_box}")
        if large_pairs.isEmpty():
            return
        points, pairs = _split_boxes(points, large_pairs, grid)


def _split_boxes(
    points: DataFrame, pairs: DataFrame, grid: _GridGeometry
) -> tuple[DataFrame, DataFrame]:
    """Bisect the paired boxes along every axis and return their points and the new pairs."""
    boxes = pairs.selectExpr("explode(array(a_box, b_box)) AS box").distinct()
    box_points = join_dimension(
        points, materialise(boxes, "boxes"), "box", spread_by="id", how="inner"
    )
    bounds = materialise(box_points.groupBy("box").agg(grid.shape()), "bounds")
    child_bits = ", ".join(
        f"int({x} - shape.low_{x} > shape.high_{x} - {x})" for x in grid.axes
    )
    points = join_dimension(box_points, bounds, "box", spread_by="id").selectExpr(
        "id", "node", *grid.axes, "box AS parent", f"concat(box, {child_bits}) AS box"
    )
    points = materialise(points, "points")
    child_boxes = points.groupBy("parent", "box").agg(grid.shape())
    pairs = pairs.selectExpr(
        "a_node", "b_node", "a_box AS a_parent", "b_box AS b_parent"
    )
    for side in "ab":
        pairs = pairs.join(
            child_boxes.toDF(f"{side}_parent", f"{side}_box", side), f"{side}_parent"
        )
    pairs = pairs.filter(grid.may_touch()).selectExpr(
        "a_box",
        "b_box",
        "a_node",
        "b_node",
        "a.size AS a_size",
        "b.size AS b_size",
        f"{grid.surely_touch()} AS touch",
    )
    return points, materialise(pairs, "adjacent_boxes")
