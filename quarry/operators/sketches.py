"""Bounded-memory summaries of a corpus: distinct-word estimates and frequent words.

Frequent words use mergeable Misra-Gries summaries. Each partition folds its tokens into at most
``capacity`` counters; a word's counter undercounts its partition's true count by at most
tokens_in_partition / (capacity + 1). Adding the partitions' counters word by word therefore
undercounts the corpus count by at most N / (capacity + 1) <= eps * N, and the shuffle carries at
most ``capacity`` rows per partition whatever the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens


def approx_distinct_words(docs: DataFrame, lg_k: int = 16) -> DataFrame:
    """(approx_distinct_words): HyperLogLog estimate of the vocabulary size.

    A DataSketches HLL sketch with 2^lg_k buckets (relative standard error about 0.4% at the
    default); partial sketches from each partition are merged, so the estimate depends on the
    set of words, not on how documents are partitioned. The sketch skips empty strings, so every
    word is counted behind a constant character.
    """
    words = docs.select(F.explode(word_tokens(F.col("text"))).alias("word"))
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_k)).cast("long").alias("approx_distinct_words")
    )


def _fold(summary: pd.Series, counts: pd.Series, capacity: int) -> pd.Series:
    """Merge weighted counts into a Misra-Gries summary of at most ``capacity`` counters."""
    merged = summary.add(counts, fill_value=0) if len(summary) else counts
    if len(merged) > capacity:
        cut = merged.nlargest(capacity + 1).iloc[-1]
        merged = merged[merged > cut] - cut
    return merged


def _partition_summaries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if len(batch):
                summary = _fold(summary, batch["word"].value_counts(), capacity)
        if len(summary):
            yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.values.astype("int64")})

    return summarise


def heavy_hitter_words(docs: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """(word, est_n) for every word making up at least ``phi`` of all tokens.

    No word below (phi - eps) of the tokens is reported, and each estimate is within eps * N of
    the true count, where N is the number of tokens.
    """
    if not 0 < eps <= phi <= 1:
        raise ValueError("need 0 < eps <= phi <= 1")
    capacity = math.ceil(1 / eps) - 1
    words = docs.select(F.explode(word_tokens(F.col("text"))).alias("word"))
    summaries = words.mapInPandas(_partition_summaries(capacity), "word string, n long")
    total = docs.select(F.size(word_tokens(F.col("text"))).alias("k")).agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("double")
    ).scalar()
    estimates = summaries.groupBy("word").agg(F.sum("n").cast("long").alias("est_n"))
    return estimates.filter(F.col("est_n") >= F.lit(phi - eps) * total).select("word", "est_n")
