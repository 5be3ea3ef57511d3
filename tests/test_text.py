"""Corpus queries against their SQL statements, plus hand-made splitting cases and laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import csv_fields, utf16_length, word_tokens
from quarry.operators import sketches as K
from quarry.operators import text as TX
from quarry.plans import text as plans
from quarry.sources import corpus as C

KEYED = {
    "tokenize": ["doc_id", "position"],
    "document_count": None,
    "term_frequencies": ["doc_id", "word"],
    "word_count": ["word"],
    "word_count_salted": ["word"],
    "word_count_partitioned": ["word"],
    "distinct_word_count": None,
    "average_word_length": None,
    "top_words": ["rank"],
    "document_frequency": ["word"],
    "document_lengths": ["doc_id"],
    "word_stats_by_file": ["source_file"],
    "word_count_job": None,
    "load_corpus_documents": ["doc_id"],
    "word_collocations": ["first_word", "second_word"],
    "document_keywords": ["doc_id", "rank"],
}


# Each case: text and the tokens it must give. The emoji lies beyond U+FFFF.
TOKEN_CASES = [
    ("", [""]),
    ("  ", []),
    (" a  b ", ["", "a", "", "b"]),
    ("a\tb", ["a\tb"]),
    ("A a a.", ["A", "a", "a."]),
    ("a\U0001F600", ["a\U0001F600"]),
    (None, []),
    ("x​y z", ["x​y", "z"]),
]


def test_token_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "doc_id long, text string")
    got = {r["doc_id"]: r["toks"] for r in df.select("doc_id", word_tokens(F.col("text")).alias("toks")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, (TOKEN_CASES[i], got[i])
    lens = df.select(utf16_length(F.lit("a\U0001F600")).alias("n")).first()["n"]
    assert lens == 3


def test_csv_field_rule(spark):
    cases = [("", [""]), (",,,", []), ("a,,b,,", ["a", "", "b"]), (",a", ["", "a"]), ("a, ,", ["a", " "])]
    df = spark.createDataFrame(cases, "text string, want array<string>")
    for r in df.select(csv_fields(F.col("text")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_counts_agree_and_sum_to_tokens(spark, odd):
    docs = plans._docs(spark, odd)
    plain = sorted(map(tuple, TX.word_count(docs).collect()))
    assert plain == sorted(map(tuple, TX.word_count_salted(docs, 3).collect()))
    assert plain == sorted(map(tuple, TX.word_count_salted(docs, 1).collect()))
    assert plain == sorted(map(tuple, TX.word_count_partitioned(docs, 5).collect()))
    assert sum(n for _, n in plain) == TX.tokenize(docs).count()


def test_sample_documents(spark):
    # Five short made-up documents with known totals.
    lines = [
        "the heron waits by the river",
        "rain falls on the old mill",
        "two boats drift past the heron",
        "a miller counts grey stones",
        "evening comes over the river",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    stats = TX.average_word_length(docs).first()
    vocab = {w for l in lines for w in l.split(" ")}
    assert stats["n_distinct_words"] == len(vocab)
    assert stats["total_length"] == sum(len(w) for w in vocab)
    assert stats["avg_word_length"] == sum(len(w) for w in vocab) // len(vocab)
    top = TX.top_words(docs, 2).collect()
    assert [(r["word"], r["n"]) for r in top] == [("the", 5), ("heron", 2)]


def test_heavy_hitters_bounds(spark, odd):
    docs = plans._docs(spark, odd).repartition(7)
    exact = {r["word"]: r["n"] for r in TX.word_count(docs).collect()}
    total = sum(exact.values())
    phi, eps = 0.01, 0.004
    got = {r["word"]: r["est_n"] for r in K.heavy_hitter_words(docs, phi, eps).collect()}
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= (phi - eps) * total
        assert abs(est - exact[w]) <= eps * total


def test_approx_distinct_within_two_percent(spark, sf001):
    docs = plans._docs(spark, sf001)
    exact = TX.distinct_word_count(docs).first()[0]
    est = K.approx_distinct_words(docs).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_export_round_trip_with_odd_texts(spark, scratch):
    # Made-up lines with a carriage return, a tab, an emoji and blanks.
    rows = [(1, "f:a b", 1, "x\ry"), (2, "f:a b", 2, ""), (3, "f:a b", 3, "  "), (4, "g", 1, "\tz\U0001F600"), (5, "g", 2, None)]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, line_no long, text string")
    docs = C.documents(lines)
    C.export_text_files(docs, os.path.join(scratch, "export"))
    back = C.read_text_files(spark, os.path.join(scratch, "export"))
    assert C.export_mismatches(docs, back).count() == 0


def test_read_documents_numbers_lines(spark, scratch):
    # Made-up text files; the second holds a blank line and a tab.
    os.makedirs(os.path.join(scratch, "docs"))
    with open(os.path.join(scratch, "docs", "a.txt"), "w") as f:
        f.write("first line\nsecond  line\n")
    with open(os.path.join(scratch, "docs", "b.txt"), "w") as f:
        f.write("\n\tthird\n")
    docs = C.read_documents(spark, os.path.join(scratch, "docs")).collect()
    got = sorted((os.path.basename(r["source_file"]), r["line_no"], r["text"]) for r in docs)
    assert got == [("a.txt", 1, "first line"), ("a.txt", 2, "second  line"), ("b.txt", 1, ""), ("b.txt", 2, "\tthird")]
    assert len({r["doc_id"] for r in docs}) == 4


def test_line_numbers_across_many_splits(spark, scratch):
    # A made-up file read in many small splits.
    os.makedirs(os.path.join(scratch, "big"))
    with open(os.path.join(scratch, "big", "a.txt"), "w") as f:
        f.write("".join(f"line {i}\n" for i in range(1, 301)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        docs = C.read_documents(spark, os.path.join(scratch, "big")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["text"]) for r in docs) == [(i, f"line {i}") for i in range(1, 301)]


def test_neighbouring_words(spark):
    docs = spark.createDataFrame([(1, "a a a"), (2, "b"), (3, None), (4, ""), (5, "a  b ")], "doc_id long, text string")
    found = {(r["first_word"], r["second_word"]): (r["n"], r["lift"]) for r in TX.add_lift(TX.word_collocations(docs)).collect()}
    assert found == {("a", "a"): (2, 2 * 4 / (3 * 2)), ("a", ""): (1, 1 * 4 / (3 * 1)), ("", "b"): (1, 4.0)}
    assert TX.add_lift(TX.word_collocations(docs.limit(0))).count() == 0


def test_pair_counts_add_up_to_tokens(spark, odd):
    docs = plans._docs(spark, odd)
    lengths = TX.document_lengths(docs).where("n_tokens > 0").agg(F.sum("n_tokens"), F.count(F.lit(1))).first()
    assert TX.word_collocations(docs).agg(F.sum("n")).first()[0] == lengths[0] - lengths[1]


def test_keywords(spark):
    docs = spark.createDataFrame([(1, "the cat the cat"), (2, "the dog"), (3, "the b a"), (4, None), (5, "the")], "doc_id long, text string")
    found = [tuple(r) for r in TX.keywords(TX.term_frequencies(docs), TX.document_count(docs), 2).orderBy("doc_id", "rank").collect()]
    rare, common = round(math.log(5), 6), round(math.log(5 / 4), 6)
    assert found == [(1, 1, "cat", 2, round(2 * math.log(5), 6)), (1, 2, "the", 2, round(2 * math.log(5 / 4), 6)), (2, 1, "dog", 1, rare),
                     (2, 2, "the", 1, common), (3, 1, "a", 1, rare), (3, 2, "b", 1, rare), (5, 1, "the", 1, common)]
    everywhere = docs.where("text is not null")
    scores = TX.keywords(TX.term_frequencies(everywhere), TX.document_count(everywhere)).where("word = 'the'")
    assert {r["score"] for r in scores.collect()} == {0.0}
