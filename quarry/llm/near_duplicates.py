"""Near-duplicate documents: a Jaccard join on word n-grams through banded MinHash signatures.

Two documents are linked when the sets of their five-word runs have a Jaccard similarity of at least
0.8. Equal texts are handled as one text with a number of copies. Each distinct text gets MinHash
signatures for several trees (bands). In a tree, texts with the same signature prefix meet. All prefixes
have one length, the longest at which a pair at the threshold meets in some tree with the target
probability. Texts that meet, directly or through others, form a candidate group, and all pairs of a
group are verified exactly.

Verification never emits pairs. A group is cut into blocks of bounded size, each pair of blocks is
compared inside one task, and the task returns how many links each text has and which texts hang
together. Large groups thus spread over many tasks, and no link between different texts is left out.

A text with fewer than five words has one run, the whole text. Texts without words are linked only to
equal ones; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import raw_values, slices
from quarry.operators.components import connected_components
from quarry.llm.words import WordHasher, mix
from quarry.session import run_folder

RUN_WORDS = 5
SIMILARITY = 0.8
TREES = 24
FULL_DEPTH = 12
TARGET_RECALL = 0.995

#: A block of a candidate group has about this many texts and runs at most.
BLOCK_TEXTS = 400
BLOCK_RUNS = 400_000
PART_BYTES = 1 << 20


def prefix_length(similarity: float = SIMILARITY, recall: float = TARGET_RECALL, trees: int = TREES) -> int:
    """The longest prefix at which a pair at the threshold still meets often enough."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def text_runs(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs, and for each text where its runs end among them."""
    words, ends = hasher(texts)
    starts = np.concatenate([[0], ends[:-1]])
    counts = ends - starts
    runs = np.where(counts == 0, 0, np.maximum(counts - RUN_WORDS + 1, 1))
    first = np.repeat(starts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    last = np.repeat(ends, runs)
    value = np.zeros(len(first), np.uint64)
    for k in range(RUN_WORDS):
        at = first + k
        word = np.where(at < last, words[np.minimum(at, len(words) - 1)], np.uint64(k)) if len(words) else value
        value = value * np.uint64(0x100000001B3) + word
    return mix(value), np.cumsum(runs)


def _signatures(trees: int, depth: int):
    seeds = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                runs, ends = text_runs(hasher, raw_values(part.column("text")))
                counts = np.diff(ends, prepend=0)
                filled = np.flatnonzero(counts)
                prefixes = np.zeros((len(filled), trees), np.uint64)
                if len(filled):
                    begins = ends[filled] - counts[filled]
                    for k, seed in enumerate(seeds):
                        least = np.minimum.reduceat(((runs * seed) >> np.uint64(32)).astype(np.uint32), begins)
                        tree = k // depth
                        prefixes[:, tree] = mix(prefixes[:, tree] + least + np.uint64(k))
                sizes = np.where(counts > 0, trees, 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(prefixes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("digest"), pa.array(counts), lists], ["id", "digest", "n_runs", "prefixes"])

    return run


def _run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            runs, ends = text_runs(hasher, raw_values(part.column("text")))
            sets = [np.unique(s).view(np.int64) for s in np.split(runs, ends[:-1])]
            others = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(sets, pa.list_(pa.int64()))], [*others, "runs"])


def shared_runs(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set in ``left`` with every set in ``right``."""
    size, shared = [len(left), len(right)], np.zeros((len(left), len(right)), np.float32)
    both = [np.concatenate(left), np.concatenate(right)]
    common = np.intersect1d(*[np.unique(b) for b in both], assume_unique=True)
    owners = [np.repeat(np.arange(n), [len(s) for s in side]) for n, side in zip(size, (left, right))]
    column = [np.searchsorted(common, b) for b in both]
    held = [(c < len(common)) & (np.append(common, 0)[c] == b) for c, b in zip(column, both)]
    for start in range(0, len(common), 8192):
        tables = []
        for k in range(2):
            here = held[k] & (column[k] >= start) & (column[k] < start + 8192)
            table = np.zeros((size[k], min(8192, len(common) - start)), np.float32)
            table[owners[k][here], column[k][here] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def _compare_blocks(similarity: float):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), cell in frame.groupby(["part_of", "low", "high"], sort=False):
            cell = cell.drop_duplicates("node")
            sides = [cell[cell["block"] == b] for b in (low, high)]
            if not all(map(len, sides)):
                continue
            nodes, copies, sets = zip(*[(s["node"].to_numpy(), s["copies"].to_numpy(), s["runs"].tolist()) for s in sides])
            shared = shared_runs(*sets)
            union = np.add.outer(*[np.array([len(r) for r in s], np.float32) for s in sets]) - shared
            linked = shared >= similarity * union - 1e-3
            if low == high:
                np.fill_diagonal(linked, False)
            labels = [n.copy() for n in nodes]
            while True:  # spread the smallest node over all links
                new = [np.minimum(own, np.where(link, other, own[:, None]).min(1))
                       for own, other, link in ((labels[0], labels[1], linked), (labels[1], labels[0], linked.T))]
                if all(np.array_equal(a, b) for a, b in zip(new, labels)):
                    break
                labels = new
            found.append(pd.DataFrame({"node": nodes[0], "label": labels[0], "links": linked @ copies[1]}))
            if low != high:
                found.append(pd.DataFrame({"node": nodes[1], "label": labels[1], "links": linked.T @ copies[0]}))
        return pd.concat(found) if found else pd.DataFrame({"node": [], "label": [], "links": []}, dtype="int64")

    return compare


def text_digest(text: str) -> Column:
    """What equal texts have in common; null counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                         recall: float = TARGET_RECALL) -> DataFrame:
    """(``key``, class_id, n_links) for every row of ``docs``.

    class_id is the smallest key among the documents connected by links; n_links counts the other
    documents that are similar enough, equal ones included. Rows without a key are compared too.
    """
    return _classes(docs, key, text, similarity, recall).select(F.col("id").alias(key), F.col("first.first_id").alias("class_id"), "n_links")


def _classes(docs: DataFrame, key: str, text: str, similarity: float, recall: float) -> DataFrame:
    """(id, digest, first, n_links) for every row; ``first`` has the smallest key of the class and its text's digest."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", text_digest("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(
        _signatures(TREES, prefix_length(similarity, recall)), f"id {kind}, digest string, n_runs bigint, prefixes array<bigint>"
    ).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    signed.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("n_runs").alias("n_runs"), F.first("prefixes").alias("prefixes")
    ).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    met = texts.select("node", F.explode("prefixes").alias("prefix"))
    pivots = met.groupBy("prefix").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    candidates = met.join(pivots, "prefix").where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    candidates.write.parquet(f"{folder}/candidates")
    groups = connected_components(spark.read.parquet(f"{folder}/candidates"))
    grouped = texts.drop("prefixes").join(groups, "node")
    sizes = grouped.groupBy("component").agg(F.count("*").alias("texts"), F.sum("n_runs").alias("runs"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("runs") / BLOCK_RUNS)).cast("int")
    grouped = grouped.join(sizes.select("component", blocks.alias("blocks")), "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    same = (F.col("id").eqNullSafe(F.col("first_id"))) & (F.col("rows.digest") == F.col("grouped.digest"))
    rows.alias("rows").join(grouped.alias("grouped"), same).select(
        "node", "copies", "n_runs", "component", "block", "blocks", "text"
    ).mapInArrow(
        _run_sets, "node bigint, copies bigint, n_runs bigint, component bigint, block int, blocks int, runs array<bigint>"
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    total = sets.agg(F.coalesce(F.sum(F.col("n_runs") * F.col("blocks")), F.lit(0))).first()[0]
    tasks = max(1, total // BLOCK_RUNS)  # small groups share a task, each pair of blocks is dealt by itself
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = sets.withColumn("other", others).select(
        F.col("component").alias("part_of"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "runs")
    cells.groupBy(F.pmod(F.xxhash64("part_of", "low", "high"), F.lit(tasks)).alias("task")).applyInPandas(
        _compare_blocks(similarity), "node bigint, label bigint, links bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("label").alias("b")))
    per_text = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = texts.drop("prefixes").join(classes, "node", "left").join(per_text, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    keyed = F.when(F.col("first_id").isNotNull(), F.struct("first_id", "digest"))
    named = labelled.groupBy("component").agg(F.min(keyed).alias("first"))
    result = labelled.join(named, "component").select(
        "digest", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "digest").join(result, "digest").select("id", "digest", "first", "n_links")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that of the smallest key; rows without a key stay.

    Different texts under one key are different documents, each judged by its own class.
    """
    found = _classes(docs, key, text, SIMILARITY, TARGET_RECALL)
    is_first = F.struct(F.col("id").alias("first_id"), "digest").eqNullSafe(F.col("first"))
    extra = found.where(~is_first).select(F.col("id").alias(key), F.col("digest").alias("__digest")).distinct()
    kept = docs.withColumn("__digest", text_digest(text)).join(extra, [key, "__digest"], "left_anti")
    one_each = kept.where(F.col(key).isNotNull()).dropDuplicates([key, "__digest"])
    return one_each.unionByName(kept.where(F.col(key).isNull())).select(*docs.columns)
