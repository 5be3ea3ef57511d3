"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a repeatable shuffled order, again from the start when it may
repeat. A document's virtual finish time is the source's words up to its end, divided by the
source's target. Served in order of that time, all sources advance in proportion to their targets,
so any prefix of the mix has the wanted proportions; the mix ends where the total budget is used
up, at virtual time 1. The document that crosses the end stays if at least half of it fits.

Null sources form a source of their own, last in order. Null or empty texts have no words and are
never taken. Repeated rows are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.line_rules import words_of
from quarry.session import run_folder

#: Relative weights given to the sources in order, repeating.
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2

#: Each source's shuffled queue is summed in this many slices, so no task holds a whole source.
QUEUE_SLICES = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    The budget is shared by weight; a source stops at ``repeats`` times its size and its excess is
    reshared among the others. Sources that stop are those with the least capacity per weight, so
    one running sum in that order finds the common level of the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
    weighted = weighted.withColumn("capacity", F.col("source_size").cast("double") * repeats)
    fill = Window.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (budget * total - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level)
    # the first source that does not fill up sets the level; further down the sums only shrink it
    common = F.max(F.when(F.col("capacity") > F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.least("capacity", F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def queue_documents(docs: DataFrame, seed: int = 42, text: str = "text", key: str = "doc_id", source: str = "source",
                    weights=WEIGHTS, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """Each document's place in its source's queue.

    Returns key, source, size, source_size, target, queued (source words up to the document's end
    in the first pass) and copies (how often the mix takes it, 0 to ``repeats``).
    """
    sizes = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        text_size(F.col(text)).alias("size"),
    )
    folder = run_folder(docs.sparkSession, "document-sizes")
    sizes.write.parquet(folder)  # texts are read once; the queues need their sizes twice
    sizes = docs.sparkSession.read.parquet(folder).withColumn("shuffled", F.xxhash64(F.lit(seed), "key", "size"))
    sizes = sizes.withColumn("slice", F.pmod("shuffled", F.lit(QUEUE_SLICES)))
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    targets = source_targets(slices, weights, budget, repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("of"), F.col("slice").alias("at"), "offset", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("shuffled", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = sizes.withColumn("queued", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))
    ).withColumn("queued", F.col("queued") + F.col("offset"))
    served = sum((served_by_end(F.lit(n)).cast("int") for n in range(repeats)), F.lit(0))
    return queued.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "queued",
        F.when(F.col("size") > 0, served).otherwise(0).alias("copies"),
    )


def text_size(text: Column) -> Column:
    """Words in a text; a null text has none."""
    return F.size(words_of(F.coalesce(text, F.lit("")))).cast("bigint")


def served_by_end(turn: Column) -> Column:
    """Whether pass ``turn`` over the source serves the document before virtual time 1."""
    return turn * F.col("source_size") + F.col("queued") - F.col("size") / 2 <= F.col("target")


def mix_documents(docs: DataFrame, seed: int = 42, text: str = "text", key: str = "doc_id", source: str = "source",
                  **shares) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, in order of virtual finish time.

    ``key`` identifies a document; rows that repeat a key and its size share one place in the queue.
    """
    places = queue_documents(docs, seed, text, key, source, **shares).where("copies > 0").dropDuplicates([key, "size"])
    turns = places.select(
        F.col(key).alias("__key"), F.col("size").alias("__size"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                              lambda n: (n * F.col("source_size") + F.col("queued")) / F.col("target"))).alias("__finish"),
    )
    same = docs[key].eqNullSafe(F.col("__key")) & (text_size(docs[text]) == F.col("__size"))
    taken = docs.join(turns, same)
    return taken.repartitionByRange("__finish", "__key").sortWithinPartitions("__finish", "__key").select(*docs.columns)
