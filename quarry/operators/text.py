"""Corpus statistics over documents (doc_id, text).

Tokens are the pieces of a text between single U+0020 spaces, after dropping trailing spaces
(see :func:`quarry.functions.text.word_tokens`); words are compared as exact strings, the empty
word included. Counting is a hash aggregate with map-side combining, so even a word that makes up
a large share of all tokens reaches the shuffle as one partial count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import bucket_of
from quarry.functions.text import utf16_length, word_tokens
from quarry.operators.ranking import top_k, top_k_per_group


def tokenize(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(keep..., position, word): one row per token occurrence, positions from 0."""
    return docs.select(*keep, F.posexplode(word_tokens(F.col("text"))).alias("position", "word"))


def _words(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return docs.select(*keep, F.explode(word_tokens(F.col("text"))).alias("word"))


def document_count(docs: DataFrame) -> DataFrame:
    """(n_documents): every row, blank and null texts included."""
    return docs.agg(F.count(F.lit(1)).alias("n_documents"))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): occurrences of each word within each document."""
    return _words(docs, ["doc_id"]).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of each word over the corpus."""
    return _words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_salted(docs: DataFrame, buckets: int = 8) -> DataFrame:
    """(word, n) counted in two rounds: per (bucket, word), then per word.

    Documents are spread over ``buckets`` by a hash of their id, so the first round never sends
    all occurrences of one word to one task even without map-side combining.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    first = (
        _words(docs.withColumn("_bucket", bucket_of(F.col("doc_id"), buckets)), ["_bucket"])
        .groupBy("_bucket", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return first.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def word_count_partitioned(docs: DataFrame, partitions: int = 8) -> DataFrame:
    """(word, n) counted within each of ``partitions`` document partitions, then merged."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return word_count(docs.repartition(partitions))


def distinct_word_count(docs: DataFrame) -> DataFrame:
    """(n_distinct_words): exact vocabulary size."""
    return word_count(docs).agg(F.count(F.lit(1)).alias("n_distinct_words"))


def vocabulary_stats(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n_distinct_words, total_length, avg_word_length) from a distinct-word table.

    Lengths are UTF-16 code units and the average is truncated to an integer; it is null
    when there are no words.
    """
    stats = words.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_distinct_words"),
        F.coalesce(F.sum(utf16_length(F.col("word"))), F.lit(0)).cast("long").alias("total_length"),
    )
    return stats.withColumn(
        "avg_word_length",
        F.when(
            F.col("n_distinct_words") > 0,
            (F.col("total_length") / F.col("n_distinct_words")).cast("long"),
        ),
    )


def average_word_length(docs: DataFrame) -> DataFrame:
    """(total_length, n_distinct_words, avg_word_length) over the vocabulary."""
    return vocabulary_stats(word_count(docs)).select(
        "total_length", "n_distinct_words", "avg_word_length"
    )


def top_words(docs: DataFrame, k: int = 20) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent words, ties to the smaller word."""
    best = top_k(word_count(docs), k, [F.col("n").desc(), F.col("word").asc()])
    return best.select("rank", "word", "n")


def document_frequency(docs: DataFrame) -> DataFrame:
    """(word, n_documents): documents containing each word at least once.

    Each document's tokens are de-duplicated inside its own row, so only one shuffle (by word)
    is needed.
    """
    return (
        docs.select(F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_documents"))
    )


def document_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_distinct_words) per document, computed within each row."""
    tokens = word_tokens(F.col("text"))
    return docs.select(
        "doc_id",
        F.size(tokens).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(tokens)).cast("long").alias("n_distinct_words"),
    )


def word_stats_by_file(docs: DataFrame) -> DataFrame:
    """(source_file, n_documents, n_tokens, n_distinct_words, total_length, avg_word_length)."""
    per_doc = docs.select(
        "source_file", F.size(word_tokens(F.col("text"))).cast("long").alias("n_tokens")
    ).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    vocab = _words(docs, ["source_file"]).distinct()
    stats = vocabulary_stats(vocab, ["source_file"])
    return per_doc.join(stats, "source_file", "left").select(
        "source_file",
        "n_documents",
        "n_tokens",
        F.coalesce(F.col("n_distinct_words"), F.lit(0)).alias("n_distinct_words"),
        F.coalesce(F.col("total_length"), F.lit(0)).cast("long").alias("total_length"),
        "avg_word_length",
    )


def corpus_summary(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(n_documents, n_tokens, n_distinct_words, total_length, avg_word_length).

    ``counts`` is the corpus's (word, n) table, typically already written by the caller.
    """
    vocab = vocabulary_stats(counts).select(
        F.struct("n_distinct_words", "total_length", "avg_word_length").alias("v")
    ).scalar()
    tokens = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
    return document_count(docs).select(
        "n_documents",
        tokens.alias("n_tokens"),
        vocab["n_distinct_words"].alias("n_distinct_words"),
        vocab["total_length"].alias("total_length"),
        vocab["avg_word_length"].alias("avg_word_length"),
    )


def word_collocations(docs: DataFrame) -> DataFrame:
    """(first_word, second_word, n): occurrences of every two neighbouring words of a document."""
    words = docs.select(word_tokens(F.col("text")).alias("words"))
    followed = F.arrays_zip(F.col("words").alias("first_word"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("second_word"))
    pairs = words.where(F.size("words") > 1).select(F.inline(F.slice(followed, F.lit(1), F.size("words") - 1)))
    return pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def add_lift(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``lift``: how many times more often the words meet than if neighbours were drawn freely.

    How often each word comes first or second is summed from the pairs, so texts are split only once. These
    sums reach the pairs by joins, which adaptive execution splits at a very common word.
    """
    firsts = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("f"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("s"))
    total = pairs.agg(F.sum("n").cast("double")).scalar()
    return pairs.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "n", (F.col("n") * total / (F.col("f") * F.col("s"))).alias("lift"))


def keywords(frequencies: DataFrame, n_documents: DataFrame, k: int = 10) -> DataFrame:
    """(doc_id, rank, word, n, score): each document's ``k`` words with the highest n * ln(documents / documents with the word).

    ``frequencies`` comes from :func:`term_frequencies` and ``n_documents`` from :func:`document_count`. Scores
    are rounded to six decimals before ranking; ties go to the smaller word. A word of every document scores 0.
    A very common word meets its document count in a join that adaptive execution broadcasts or splits.
    """
    spread = frequencies.groupBy("word").agg(F.count(F.lit(1)).alias("_in"))
    score = F.round(F.col("n") * F.log(n_documents.scalar() / F.col("_in")), 6)
    scored = frequencies.join(spread, "word").select("doc_id", "word", "n", score.alias("score"))
    return top_k_per_group(scored, k, ["doc_id"], [F.col("score").desc(), F.col("word").asc()]).select("doc_id", "rank", "word", "n", "score")
