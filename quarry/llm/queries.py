"""Named corpus jobs over the ``documents`` and ``labels`` tables of a folder.

Each takes (spark, folder), runs one operator of this package over the whole table, and returns one
row per document with digests of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, collocations, divergence, language_model, licenses, line_dedup, line_rules, mixing, near_duplicates, quality_rules_model, sharding, token_files
from quarry.session import run_folder


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a word-level BPE vocabulary and decode it again."""
    path = tokenizer_path("word_bpe_49k.json")
    encoded = bpe.encode_texts(documents(spark, folder).select("doc_id", "text"), path).drop("text")
    return bpe.decode_tokens(encoded, path).select(
        "doc_id",
        bpe.token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its lines and by how much repeated text it holds."""
    return line_rules.judge_documents(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, by source weight."""
    queue = mixing.queue_documents(documents(spark, folder))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and templates in every document.

    score is 1 where a licence template is accepted, 0.5 where there are only phrases, else 0.
    """
    scanned = licenses.scan_licenses(documents(spark, folder).select("doc_id", "text")).drop("text")
    found = F.col("licenses.matches")
    phrases = F.filter(found, lambda m: ~m["template"])
    starts = F.transform(phrases, lambda m: m["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return scanned.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(found).alias("labels"),
        F.when(F.exists(found, lambda m: m["template"]), 1.0).when(F.size(found) > 0, 0.5).otherwise(0.0).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the documents, by a hash of their id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "quality")
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(quality_rules_model.MAX_TRAINING_ROWS)
    model = quality_rules_model.fit_rules(docs.join(F.broadcast(sample), "doc_id"))
    scored = quality_rules_model.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    model = language_model.LanguageModel(docs.where(~F.col("held_out")))
    return language_model.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


#: Ends each document in token files.
END_OF_DOCUMENT = 2


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, and list what the files hold."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), files, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", bpe.token_count(F.col("token_ids")).alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many documents it is linked to."""
    return near_duplicates.find_near_duplicates(documents(spark, folder))


def repeated_line_removals(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the lines that repeat an earlier line of the corpus, exactly or nearly."""
    none = F.array().cast("array<int>")
    return line_dedup.add_removals(documents(spark, folder), keep=["doc_id"]).select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", none).alias("removed"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language that hold together best."""
    return collocations.mine_collocations(documents(spark, folder))


#: 40 equal shards, and the same with one more in a region of its own.
SHARD_TREE = sharding.even_tree(regions=4, racks=5, shards=2)
GROWN_TREE = SHARD_TREE | {"region 4": {"rack 0": {40: 1.0}}}


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes among 40 shards, its place there, and where it would go among 41."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    grown = sharding.assign_shards(docs, GROWN_TREE, output="grown_shard")
    return sharding.number_slots(sharding.assign_shards(grown, SHARD_TREE)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of every other source of its language, and by which terms."""
    return divergence.audit_sources(documents(spark, folder))
