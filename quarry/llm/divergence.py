"""How far sources of the same language differ in their words.

A group is a source within a language, a term a run of letters and non-ASCII characters, A-Z in lower
case. Only terms of at least ``min_docs`` documents of a language are kept. Each group gives each kept term
a probability in billionths, smoothed by one occurrence; two groups differ in a term by the squared
difference of their probabilities over the second one's, rounded down.

A group's probability depends only on how often the term occurs there, its level. So terms need not be
compared one by one: each block of terms becomes a matrix of zeros and ones with a column for every
(group, level), and its product with its own transpose holds, for every two columns, how many terms stand
in both. Each such cell is priced once. Counts below 2**24 are exact in 32-bit floats, and blocks are far
smaller. Terms are sorted by frequency, so that a block of rare ones has few levels. A block with more than
``COLUMNS`` columns is halved.

Nulls in text, language and source count as ''. Only the groups, of which the result holds every pair, are
known to every task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.llm.word_split import byte_set, split_words
from quarry.operators.groups import join_groups
from quarry.operators.ranking import top_k_per_group
from quarry.session import run_folder

BETWEEN = byte_set(b for b in range(128) if not chr(b).isalpha())
UNIT = 10**9
COLUMNS = 256
SLICE_BYTES = 8 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a group, and documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"), BETWEEN, BETWEEN)
                per_doc = pa.table({"row": words.row, "term": words.ids}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
                rows = per_doc["row"].combine_chunks()
                lang, source = (part.column(name).take(rows).dictionary_encode() for name in ("lang", "source"))
                per_group = pa.table({
                    "lang": lang.indices, "source": source.indices, "term": per_doc["term"], "n": per_doc["count_all"],
                }).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
                yield pa.RecordBatch.from_arrays([
                    lang.dictionary.take(per_group["lang"].combine_chunks()), source.dictionary.take(per_group["source"].combine_chunks()),
                    words.distinct.cast(pa.string()).take(per_group["term"].combine_chunks()),
                    per_group["n_sum"].combine_chunks(), per_group["n_count"].combine_chunks(),
                ], ["lang", "source", "term", "n", "docs"])

    counted = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: int, total: int, terms: int) -> int:
    """Billionths for a term that occurs ``count`` times among ``total`` occurrences of so many terms."""
    return 1 + UNIT * (count + 1) // (total + terms)


def price_block(levels: np.ndarray, totals: list[int], terms: int, sums: np.ndarray) -> None:
    """Add to ``sums`` how far every two groups differ in the terms of ``levels`` (terms x groups).

    No sum can pass 64 bits: probabilities add up to little more than ``UNIT``, and no term's difference
    is more than ``UNIT`` times the second probability.
    """
    columns = [np.unique(level, return_inverse=True) for level in levels.T]
    sizes = [len(values) for values, _ in columns]
    if sum(sizes) > COLUMNS and len(levels) > 1:
        for half in np.array_split(levels, 2):
            price_block(half, totals, terms, sums)
        return
    starts = np.cumsum([0, *sizes[:-1]])
    present = np.zeros((len(levels), sum(sizes)), np.float32)
    for start, (_, place) in zip(starts, columns):
        present[np.arange(len(levels)), start + place] = 1
    together = (present.T @ present).astype(np.int64)
    p = np.array([probability(count, total, terms) for (values, _), total in zip(columns, totals) for count in values.tolist()])
    priced = together * ((p[:, None] - p) ** 2 // p)
    sums += np.add.reduceat(np.add.reduceat(priced, starts, axis=0), starts, axis=1)


def compare_groups(kept: DataFrame, groups: dict[str, dict[str, int]], terms: dict[str, int]) -> DataFrame:
    """(lang, source, item, value): for every two groups of a language their difference over all kept terms.

    ``kept`` has a row for each term with its counts by source. ``groups`` has the occurrences of kept terms
    by language and source, ``terms`` the number of kept terms.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, sources in groups.items()}
        places = {lang: {source: i for i, source in enumerate(sources)} for lang, sources in groups.items()}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                counts = batch.filter(pc.equal(batch.column("lang"), lang)).column("counts")
                found = counts.flatten()
                levels = np.zeros((len(counts), len(places[lang])), np.int64)
                term = np.repeat(np.arange(len(counts)), pc.list_value_length(counts).to_numpy())
                levels[term, [places[lang][s] for s in found.field("source").to_pylist()]] = found.field("n").to_numpy()
                price_block(levels, list(groups[lang].values()), terms[lang], sums[lang])
        for lang, held in sums.items():
            names = list(groups[lang])
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * held.size, "source": np.repeat(names, len(names)).tolist(), "item": names * len(names), "value": held.ravel()})

    ordered = kept.sortWithinPartitions("lang", "n").select("lang", "counts")
    partial = ordered.mapInArrow(compare, "lang string, source string, item string, value bigint")
    return partial.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _probability(count: Column, total: Column, terms: Column) -> Column:
    return 1 + F.call_function("div", F.lit(UNIT).cast("decimal(38, 0)") * (count + 1), (total + terms).cast("decimal(38, 0)"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group.

    Part ``pair`` lists the other sources of the language by how far the group differs from them, part
    ``term`` its ``top`` terms that are likelier than in the whole language, by how much. Rank 1 differs
    most; ties go to the smaller item.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "source-audit")
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    terms = count_terms(rows).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms.where(F.col("docs") >= min_docs).drop("docs").write.parquet(folder)
    kept = spark.read.parquet(folder)

    single = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    by_lang, vocabulary = defaultdict(dict), {}
    listed = groups.orderBy("lang", "source").collect()
    for row in listed:
        by_lang[row.lang][row.source] = row.total
        vocabulary[row.lang] = row.terms
    groups = spark.createDataFrame(listed, groups.schema)

    sums = compare_groups(kept, dict(by_lang), vocabulary)
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    order = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    scored = join_groups(single, groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _probability(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")).where("p > q")
    best = top_k_per_group(scored.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")), top, ["lang", "source"], order)
    return ranked.withColumn("part", F.lit("pair")).unionByName(best.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
