"""Named corpus queries over the ``corpus_lines`` table of a folder.

Each row of ``corpus_lines`` is one document; ``doc_id`` is its ``line_id``. Texts are tokenized
as they are stored: a null text has no tokens, while an empty text has one empty token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sketches as K
from quarry.operators import text as TX
from quarry.session import run_folder
from quarry.sources import corpus as C
from quarry.sources.tables import read_table

SALT_BUCKETS = 8
PARTITIONS = 8
TOP_WORDS_K = 20
KEYWORDS_K = 10
HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0002


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines").select(
        F.col("line_id").alias("doc_id"), "source_file", "text"
    )


def load_corpus_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table, export one text file per source file, and verify the export.

    The export is read back line by line and must give the same (source_file, line_no, text)
    rows; any difference raises an error naming how many rows differ.
    """
    root = run_folder(spark, "load_corpus_documents")
    C.documents(read_table(spark, folder, "corpus_lines")).write.parquet(f"{root}/documents")
    docs = spark.read.parquet(f"{root}/documents")
    C.export_text_files(docs, f"{root}/export")
    back = C.read_text_files(spark, f"{root}/export")
    bad = C.export_mismatches(docs, back).count()
    if bad:
        raise RuntimeError(f"text export of {root} differs from the documents in {bad} rows")
    return docs


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence: doc_id, position, word."""
    return TX.tokenize(_docs(spark, folder))


def document_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents, blank ones included."""
    return TX.document_count(_docs(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each document."""
    return TX.term_frequencies(_docs(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word across the corpus."""
    return TX.word_count(_docs(spark, folder))


def word_count_salted(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in two rounds through eight hash buckets."""
    return TX.word_count_salted(_docs(spark, folder), SALT_BUCKETS)


def word_count_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts within eight document partitions, then merged."""
    return TX.word_count_partitioned(_docs(spark, folder), PARTITIONS)


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact vocabulary size."""
    return TX.distinct_word_count(_docs(spark, folder))


def average_word_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean UTF-16 length of the distinct words, truncated."""
    return TX.average_word_length(_docs(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words."""
    return TX.top_words(_docs(spark, folder), TOP_WORDS_K)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents containing each word."""
    return TX.document_frequency(_docs(spark, folder))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and distinct words of every document."""
    return TX.document_lengths(_docs(spark, folder))


def word_stats_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens, vocabulary and average word length of each source file."""
    return TX.word_stats_by_file(_docs(spark, folder))


def approx_distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size."""
    return K.approx_distinct_words(_docs(spark, folder))


def approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, counted within 0.02% of the tokens."""
    return K.heavy_hitter_words(_docs(spark, folder), HEAVY_SHARE, HEAVY_ERROR)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole word-count program: write per-word counts, then summarise the corpus.

    Counts are written once and the summary reads them back, so tokens are produced in a
    single pass over the corpus.
    """
    docs = _docs(spark, folder)
    out = run_folder(spark, "word_count_job") + "/word_counts"
    TX.word_count(docs).write.parquet(out)
    return TX.corpus_summary(docs, spark.read.parquet(out))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of neighbouring words with its count and how far that exceeds chance."""
    out = run_folder(spark, "word_collocations") + "/pairs"
    TX.word_collocations(_docs(spark, folder)).write.parquet(out)
    return TX.add_lift(spark.read.parquet(out))


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best set each document apart from the rest of the corpus.

    Word counts are written once; the ranking and the number of documents with each word are taken from them.
    """
    docs = _docs(spark, folder)
    out = run_folder(spark, "document_keywords") + "/term_frequencies"
    TX.term_frequencies(docs).write.parquet(out)
    return TX.keywords(spark.read.parquet(out), TX.document_count(docs), KEYWORDS_K)
