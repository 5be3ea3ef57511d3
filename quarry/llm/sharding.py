"""Dealing documents to shards by descending a weighted tree of regions, racks and shards.

At every node each child draws a number from a hash of the document's key and the child's name,
stretched by the weight below that child; the best draw wins. A child thus receives documents in
proportion to its weight, and its draws depend on nothing but its own name and weight. When weights
change, documents only move into subtrees that became heavier or out of those that became lighter. A
new shard that comes as a region of its own takes documents only into itself.

Documents with equal keys go to the same shard; a null key is a key like any other. Every row of a shard
has a ``slot``, its place there, counted from 0 without gaps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix
from quarry.session import run_folder

#: Regions by name, each with racks by name, each with the weights of its shards by number.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> dict:
    """A tree of equal shards, numbered from 0: so many regions, racks in each, and shards in each rack."""
    return {f"region {i}": {f"rack {j}": {(i * racks + j) * shards + k: 1.0 for k in range(shards)} for j in range(racks)}
            for i in range(regions)}


def weight_of(node: Mapping | float) -> float:
    return sum(map(weight_of, node.values())) if isinstance(node, Mapping) else node


def draw(keys: np.ndarray, path: str, weight: float) -> np.ndarray:
    """A child's draws for hashed keys; the smallest wins. Times until it rings, at a rate of ``weight``."""
    salt = np.uint64(int.from_bytes(blake2b(path.encode(), digest_size=8).digest(), "little"))
    uniform = ((mix(keys ^ salt) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
    return -np.log(uniform) / weight


def choose_shards(keys: np.ndarray, tree: Tree) -> np.ndarray:
    """The shard of each hashed key (unsigned 64-bit)."""
    chosen = np.empty(len(keys), np.int32)

    def descend(rows: np.ndarray, node: Mapping, path: str) -> None:
        children = [(name, child) for name, child in node.items() if weight_of(child) > 0]
        best, winner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        for number, (name, child) in enumerate(children):
            drawn = draw(keys[rows], f"{path}/{name}", weight_of(child))
            won = drawn < best
            best[won], winner[won] = drawn[won], number
        for number, (name, child) in enumerate(children):
            below = rows[winner == number]
            if isinstance(child, Mapping):
                descend(below, child, f"{path}/{name}")
            else:
                chosen[below] = name

    if not weight_of(tree) > 0:
        raise ValueError("a tree needs a shard with a weight above 0")
    descend(np.arange(len(keys)), tree, "")
    return chosen


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", output: str = "shard") -> DataFrame:
    """``docs`` with the column ``output``; a column that already has this name is replaced.

    Every row is dealt where it lies, by its key alone.
    """
    hashed = "__key"
    kept = docs.drop(output)
    schema, names = kept.withColumn(output, F.lit(0)).schema, kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = choose_shards(batch.column(hashed).to_numpy().view(np.uint64), tree)
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shards, pa.int32())], [*names, output])

    return kept.withColumn(hashed, F.xxhash64(docs[key])).mapInArrow(run, schema)


def number_slots(assigned: DataFrame, shard: str = "shard", output: str = "slot") -> DataFrame:
    """``assigned`` with each row's place in its shard, from 0 without gaps.

    Each partition numbers its own rows of every shard and is written with these numbers, so they hold
    when executors are lost. Then each partition's numbers move up by what the ones before it hold; that
    takes one row for each partition and shard.
    """
    spark, folder = assigned.sparkSession, run_folder(assigned.sparkSession, "shard-slots")
    schema = assigned.drop(output).withColumn("__piece", F.lit(0)).withColumn(output, F.lit(0).cast("bigint")).schema
    names = schema.names[:-2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            shards = batch.column(shard).to_numpy()
            slots = np.empty(len(shards), np.int64)
            for number in np.unique(shards).tolist():
                rows = np.flatnonzero(shards == number)
                slots[rows] = np.arange(len(rows)) + seen.get(number, 0)
                seen[number] = seen.get(number, 0) + len(rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(np.full(len(shards), piece), pa.int32()),
                                              pa.array(slots)], schema.names)

    assigned.mapInArrow(count, schema).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    earlier = Window.partitionBy(shard).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy(shard, "__piece").agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select(shard, "__piece", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return pieces.join(before, [shard, "__piece"]).select(
        *names, (F.col(output) + F.col("__before")).alias(output))
