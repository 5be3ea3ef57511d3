"""From raw documents to training tokens.

Each stage takes (spark, docs, folder) and returns the documents it keeps. ``run`` writes every stage as
Parquet and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, line_dedup, line_rules, mixing, near_duplicates
from quarry.llm.queries import documents, tokenizer_path
from quarry.session import run_folder


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove noisy lines, and documents that fail the quality rules."""
    return _with_length(line_rules.keep_clean_documents(docs))


def dedupe_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line, exactly or nearly."""
    return _with_length(line_dedup.remove_repeated_lines(docs))


def dedupe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight; a document may be taken twice."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; ``decoded`` is what the ids stand for.

    The ids are written in between, so that no task needs an encoder and a decoder in memory at once.
    """
    path, written = tokenizer_path("word_bpe_49k.json"), run_folder(spark, "corpus-tokens")
    bpe.encode_texts(docs, path).drop("text").write.parquet(written)
    return bpe.decode_tokens(spark.read.parquet(written), path).withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality rules", clean),
    ("line dedup", dedupe_lines),
    ("near duplicates", dedupe_documents),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the tokenized documents."""
    docs, written = documents(spark, folder), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
