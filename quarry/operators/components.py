"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is one of its nodes.

    In each round every node moves to its neighbour of lowest hash, if that is lower than its own, and
    edges are redrawn between the places reached. Chains and stars of any size shrink to a fraction at
    once, so the number of rounds grows with the logarithm of the largest component. Each round is
    written out, which cuts the lineage.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")
    current, moves = edges.select("a", "b").where("a <> b"), []
    while True:
        both = current.union(current.select("b", "a"))
        best = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("node")))
        path = f"{folder}/{len(moves)}"
        both.groupBy("a").agg(best.alias("best")).select(
            F.col("a").alias("node"), F.when(F.col("best.rank") < F.xxhash64("a"), F.col("best.node")).otherwise(F.col("a")).alias("component")
        ).write.parquet(f"{path}/moves")
        move = spark.read.parquet(f"{path}/moves")
        moves.append(move)
        current.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().write.parquet(f"{path}/edges")
        current = spark.read.parquet(f"{path}/edges")
        if current.isEmpty():
            break
    found = moves[0]
    for move in moves[1:]:
        found = found.join(move.toDF("component", "later"), "component", "left").select(
            "node", F.coalesce("later", "component").alias("component"))
    return found
