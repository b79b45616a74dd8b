"""Density clustering (DBSCAN) of points with a few numeric features.

Space is cut into cells so small that all points of a cell are neighbours.  A
cell with enough points is a group of core points as a whole, so only the few
points of the other cells are compared one by one, and the work grows with the
number of points, however crowded a place is.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.components import connected_components
from tillwise.functions.ranking import with_positions
from tillwise.session import checkpoint_root

# Cells are halved at most this often: distances within a billionth of eps then count as eps.
MAX_HALVINGS = 31


def density_clusters(rows: DataFrame, columns: Sequence[str], key: str, eps: float = 0.5,
                     min_samples: int = 5) -> DataFrame:
    """Cluster, is_core and is_noise of each row, by Euclidean distance over ``columns``.

    A core row has at least ``min_samples`` rows within ``eps``, itself included.
    Core rows within ``eps`` of each other share a cluster; other rows take the
    cluster of a core row within ``eps``, or are noise (-1).  A row with a null
    value is noise.  Each row looks into (2 * sqrt(d) + 3) ** d cells at most,
    so this is meant for two to four columns.
    """
    checkpoint_root(rows.sparkSession)
    side = eps / math.sqrt(len(columns))
    steps = _steps(len(columns))
    x = F.array(*[F.col(c).cast("double") for c in columns])
    located = rows.select(key, x.alias("x"))
    points = (located.where(~F.exists("x", lambda v: v.isNull())).groupBy("x").agg(F.count(F.lit(1)).alias("w"))
              .withColumn("cell", _cell(F.col("x"), side, 0)))
    sizes = points.groupBy("cell").agg((F.sum("w") >= min_samples).alias("crowded"))
    points = points.join(sizes, "cell").checkpoint()

    near = _near_points(points, steps, eps).checkpoint()
    single = near.groupBy("x").agg((F.sum("w") >= min_samples).alias("is_core"))
    core_y = single.where("is_core").select(F.col("x").alias("y"), F.lit(True).alias("y_core"))
    to_core = (near.join(single, "x").join(core_y, "y", "left").where("crowded or y_core")
               .select("x", "is_core", "cell", "y_cell").checkpoint())

    crowded = points.where("crowded")
    edges = (to_core.where("is_core and cell <> y_cell").select(F.col("cell").alias("a"), F.col("y_cell").alias("b"))
             .union(_close_cells(crowded.select("cell", "x"), steps, side, eps)))
    # a core point belongs to its own cell, any other to the cell of a core point near it
    homes = crowded.select("x", "cell", F.lit(True).alias("is_core")).union(
        to_core.groupBy("x", "is_core").agg(F.min(F.when(F.col("is_core"), F.col("cell")).otherwise(F.col("y_cell")))
                                            .alias("cell")).select("x", "cell", "is_core"))
    homes = (homes.join(connected_components(edges).withColumnRenamed("node", "cell"), "cell", "left")
             .select("x", "is_core", F.coalesce("component", "cell").alias("component")).checkpoint())
    numbers = with_positions(homes.select("component").distinct(), ["component"])
    labels = homes.join(numbers, "component").select("x", "is_core", (F.col("position") - 1).cast("int").alias("Cluster"))
    return located.join(labels, "x", "left").select(
        key, F.coalesce("Cluster", F.lit(-1)).alias("Cluster"), F.coalesce("is_core", F.lit(False)).alias("is_core"),
        F.col("Cluster").isNull().alias("is_noise"))


def _steps(dims: int) -> list[tuple[int, ...]]:
    """Steps from a cell to all cells that can hold a point within eps, its own included."""
    reach = math.isqrt(dims) + 1
    return [s for s in itertools.product(range(-reach, reach + 1), repeat=dims)
            if sum(max(abs(v) - 1, 0) ** 2 for v in s) <= dims]


def _cell(x: Column, side: float, halvings: int) -> Column:
    return F.transform(x, lambda v: F.floor(v / side * 2 ** halvings))


def _around(cell: str, steps: list[tuple[int, ...]]) -> Column:
    """One row for each cell that ``steps`` lead to."""
    moves = F.array(*[F.array(*[F.lit(v).cast("long") for v in s]) for s in steps])
    return F.explode(F.transform(moves, lambda move: F.zip_with(F.col(cell), move, lambda a, b: a + b)))


def _near_points(points: DataFrame, steps: list[tuple[int, ...]], eps: float) -> DataFrame:
    """Points ``y`` (of weight ``w``) within eps of each point ``x`` whose cell is not crowded."""
    looking = points.where("not crowded").select("x", "cell", _around("cell", steps).alias("y_cell"))
    seen = points.select(F.col("cell").alias("y_cell"), F.col("x").alias("y"), "w", "crowded")
    squares = F.zip_with("x", "y", lambda a, b: (a - b) * (a - b))
    return looking.join(seen, "y_cell").where(_total(squares) <= eps * eps)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _boxes(points: DataFrame, side: float, halvings: int, dims: int) -> DataFrame:
    """The smallest box around the points of each part of a cell."""
    return points.groupBy("cell", _cell(F.col("x"), side, halvings).alias("part")).agg(
        F.array(*[F.min(F.col("x")[i]) for i in range(dims)]).alias("low"),
        F.array(*[F.max(F.col("x")[i]) for i in range(dims)]).alias("high"))


def _close_cells(points: DataFrame, steps: list[tuple[int, ...]], side: float, eps: float) -> DataFrame:
    """Pairs ``a``, ``b`` of cells that have points within eps of each other.

    Boxes around the points settle most pairs: the farthest corners are within
    eps, or the nearest sides are not.  Only for the rest are both boxes halved.
    """
    dims = len(steps[0])
    boxes = _boxes(points, side, 0, dims)
    ahead = [s for s in steps if s > (0,) * dims]  # each pair once
    pairs = (_named(boxes, "a").withColumn("b", _around("a", ahead)).join(_named(boxes, "b"), "b"))
    linked = None
    for halvings in range(1, MAX_HALVINGS + 1):
        pairs = _measured(pairs).where(F.col("nearest") <= eps * eps).checkpoint()
        sure = pairs.where((F.col("farthest") <= eps * eps) | F.lit(halvings == MAX_HALVINGS)).select("a", "b").distinct()
        linked = sure if linked is None else linked.union(sure)
        unsure = pairs.join(sure, ["a", "b"], "left_anti").select("a", "b", "part_a", "part_b")
        if unsure.isEmpty():
            break
        halves = _boxes(points, side, halvings, dims)
        pairs = unsure
        for name in ("a", "b"):
            inner = _named(halves, name).withColumn("whole", F.transform(f"part_{name}", lambda p: F.shiftright(p, 1)))
            pairs = (pairs.withColumnRenamed(f"part_{name}", "whole").join(inner, [name, "whole"]).drop("whole"))
    return linked


def _named(boxes: DataFrame, name: str) -> DataFrame:
    return boxes.select(F.col("cell").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("part", "low", "high")])


def _measured(pairs: DataFrame) -> DataFrame:
    """Squared distances between the nearest and the farthest places of two boxes."""
    up = F.zip_with("low_b", "high_a", lambda low, high: low - high)
    down = F.zip_with("low_a", "high_b", lambda low, high: low - high)
    gaps = F.zip_with(up, down, lambda p, q: F.pow(F.greatest(p, q, F.lit(0.0)), 2))
    spans = F.zip_with(up, down, lambda p, q: F.pow(F.least(p, q), 2))
    return pairs.select("a", "b", "part_a", "part_b", _total(gaps).alias("nearest"), _total(spans).alias("farthest"))
