"""Clusters of any shape: places where many points lie close together, joined along chains of such places.

A point is core when at least ``min_points`` points, itself included, lie within ``radius`` of it. Core points
within ``radius`` of each other share a cluster. Other points join a cluster whose core point is within
``radius``, or are noise.

Points are never compared with all others. Equal points become one place with a count, and places fall into
square cells so small that any two points of a cell are within ``radius``:

* A cell with ``min_points`` points is core as a whole. Only places of emptier cells count the points around
  them, and such a cell has few of them, so this work grows with the number of places, however dense they are.
* All core places of a cell share a cluster, so clusters are connected components of cells, not of points.
* Two cells are joined when their closest core places are within ``radius``. Only the places on the sides that
  face each other can be closest, so only these outlines are compared.

All tables here grow with the points, and each place is repeated for the cells around it, which Spark's size
estimates don't see. So tables are joined by sorting and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import is_finite
from quarry.operators.components import connected_components
from quarry.session import run_folder

#: Width of a cell in radiuses. The diagonal stays below one radius, and a radius spans at most two further cells.
CELL = 0.7
REACH = range(-2, 3)


def _cell(row: Column, col: Column) -> Column:
    return F.struct(row.alias("row"), col.alias("col"))


def _cells_around(rows=REACH, cols=REACH) -> Column:
    """The cells that far from ``cell``, one row each."""
    return F.explode(F.array(*[_cell(F.col("cell.row") + r, F.col("cell.col") + c) for r in rows for c in cols]))


def _near(radius: float) -> Column:
    x, y = F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")
    return (F.col("a.cell") == F.col("b.cell")) & (x * x + y * y <= radius * radius)


def _joined_cells(core: DataFrame, radius: float) -> DataFrame:
    """(a, b): cells whose closest core places are within ``radius``, each pair once."""
    columns = core.groupBy("cell", "x").agg(F.min("y").alias("first"), F.max("y").alias("last"))
    rows = core.groupBy("cell", "y").agg(F.min("x").alias("first"), F.max("x").alias("last"))
    # cells further on in y face each other with rising y at every x; those in line with each other, with rising x
    ahead = columns.select(F.col("cell").alias("of"), "x", F.col("last").alias("y"), _cells_around(cols=(1, 2)).alias("cell"))
    behind = columns.select("cell", "x", F.col("first").alias("y"))
    beside = rows.select(F.col("cell").alias("of"), F.col("last").alias("x"), "y", _cells_around(rows=(1, 2), cols=(0,)).alias("cell"))
    before = rows.select("cell", F.col("first").alias("x"), "y")
    pairs = [one.alias("a").join(other.alias("b").hint("merge"), _near(radius)).select(F.col("a.of").alias("a"), F.col("b.cell").alias("b"))
             for one, other in ((ahead, behind), (beside, before))]
    return pairs[0].union(pairs[1]).distinct()


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """(point_id, is_core, dense_cluster_id) for ``points`` (point_id, x, y).

    A cluster's id is the smallest point_id among its core points. A point that isn't core joins the cluster with
    the smallest id among those it is near to, and links no clusters; noise has a null id. Points with a
    coordinate that isn't a finite number are near to nothing.
    """
    if radius <= 0 or min_points < 1:
        raise ValueError("radius must be positive and min_points at least 1")
    spark, folder = points.sparkSession, run_folder(points.sparkSession, "density-clusters")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    width = CELL * radius
    located = points.where(is_finite(F.col("x")) & is_finite(F.col("y")))
    places = save(located.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("point_id").alias("first_id")).withColumn(
        "cell", _cell(F.floor(F.col("x") / width), F.floor(F.col("y") / width))), "places")
    filled = places.groupBy("cell").agg(F.sum("n").alias("in_cell"))
    full = places.join(filled.where(F.col("in_cell") >= min_points).hint("merge"), "cell", "left_semi")
    sparse = save(places.join(filled.where(F.col("in_cell") < min_points).hint("merge"), "cell", "left_semi"), "sparse")

    around = sparse.select("x", "y", _cells_around().alias("cell"))
    crowded = around.alias("a").join(places.alias("b").hint("merge"), _near(radius)).groupBy("a.x", "a.y").agg(F.sum("b.n").alias("near")).where(
        F.col("near") >= min_points)
    core = save(full.select("cell", "x", "y", "first_id").union(sparse.join(crowded.hint("merge"), ["x", "y"]).select("cell", "x", "y", "first_id")), "core")

    parts = connected_components(_joined_cells(core, radius)).withColumnRenamed("node", "cell")
    cells = core.groupBy("cell").agg(F.min("first_id").alias("first_id")).join(parts.hint("merge"), "cell", "left").withColumn(
        "component", F.coalesce("component", "cell"))
    ids = cells.groupBy("component").agg(F.min("first_id").alias("cluster"))
    core = save(core.join(cells.select("cell", "component").join(ids.hint("merge"), "component").hint("merge"), "cell").select("cell", "x", "y", "cluster"), "clustered")

    edge = around.join(core.hint("merge"), ["x", "y"], "left_anti").alias("a").join(core.alias("b").hint("merge"), _near(radius)).groupBy("a.x", "a.y").agg(
        F.min("b.cluster").alias("cluster"))
    found = core.select("x", "y", "cluster", F.lit(True).alias("core")).union(edge.select("x", "y", "cluster", F.lit(False)))
    return points.join(found.hint("merge"), ["x", "y"], "left").select(
        "point_id", F.coalesce("core", F.lit(False)).alias("is_core"), F.col("cluster").alias("dense_cluster_id"))
