"""Removal of lines that repeat an earlier line, exactly or nearly.

Two lines match when the Jaccard similarity of their word sets is at least 0.8. A line is removed when
an earlier one matches it, earlier meaning a smaller document key or the same document further up.
This is an exact set-similarity join in Spark's own functions:

* Lines with equal word sets are merged by digest; only the first of them goes on.
* Each line's words are ordered by rarity. All words of the corpus are counted in ``COUNTERS`` hashed
  counters, a table of fixed size. Matching lines must share a word among the first fifth or so. The
  order only affects speed, never the result.
* Words that make up ``COMMON`` of all words or more would bring too many short lines together. There a short
  line meets others at a quarter of its summary as well: lines that match differ in at most three bits, so at
  least one of four quarters is equal.
* Lines meet at those words, but only count as candidates if their lengths, the places of the shared
  word and a 64-bit summary of their words still allow 0.8.
* Long lines need a wider summary, so candidates meet again with ``WIDE`` times as many bits.
* What is left, usually little, meets with its whole word sets, which decides.

All meetings are semi joins: they ask whether a line has a partner and never list pairs, so a large
group of near copies costs one row for each line and word, not one for each pair.

Blank lines stay. A null text has no lines. Different texts under one key are documents of their own, ordered
by a hash of the text; rows that repeat both key and text count as one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.line_rules import WORD, words_of
from quarry.session import run_folder

#: Makes Spark delete a step's shuffle files as soon as its table is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COUNTERS = 1 << 18
WIDE = 4
COMMON = 1 / 4096
#: Lines with fewer words only meet at quarters; those with up to ``MEETS_SHORT`` words may match such a line.
SHORT, MEETS_SHORT = 16, 18


def counter_of(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(COUNTERS - 1).cast("int")


def word_levels(text: DataFrame) -> Column:
    """For each counter how frequent its words are, on a logarithmic scale from 0 to 127; odd if they are common."""
    flat = text.select(F.replace("text", F.lit("\n"), F.lit(" ")).alias("text"))  # splits faster
    words = flat.select(F.explode(words_of(F.col("text"))).alias("word"))
    counts = words.groupBy(counter_of(F.xxhash64("word")).alias("counter")).count().collect()
    levels = ["0"] * COUNTERS
    total = sum(row["count"] for row in counts)
    for row in counts:
        levels[row.counter] = str(2 * min(63, row["count"].bit_length()) + (row["count"] >= COMMON * total))
    return F.split(F.lit(",".join(levels)), ",").cast("array<bigint>")  # a constant, so it is parsed once


def line_words(line: Column, levels: Column) -> Column:
    """The line's distinct words as numbers that sort by frequency level, then by hash."""
    def number(value: Column) -> Column:
        level = F.coalesce(F.get(levels, counter_of(value)), F.lit(0))  # never null, which sorts faster
        return F.shiftleft(level, 56) + F.shiftrightunsigned(value, 8)

    hashes = F.array_distinct(F.transform(words_of(line), lambda word: F.xxhash64(word)))
    return F.sort_array(F.transform(hashes, number))


def word_bits(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it.

    Every word that only one of two lines has flips one bit, so the lines differ in at least as many
    words as their summaries differ in bits.
    """
    def flip(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), word.bitwiseAND(63).cast("int")))

    return F.aggregate(words, F.lit(0).cast("bigint"), flip)


def wide_bits(words: Column) -> Column:
    """``WIDE`` summaries, each of its own part of the words, so that their differences add up."""
    return F.array(*[
        word_bits(F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(WIDE - 1) == part)) for part in range(WIDE)])


def meeting_points(word: Column, size: Column, bits: Column) -> Column:
    """Where a line meets others at one of its words: at the word, or at the quarters of its summary, or both."""
    quarters = [F.xxhash64(word, F.lit(k), F.shiftrightunsigned(bits, 16 * k).bitwiseAND(0xFFFF)) for k in range(4)]
    common = F.shiftright(word, 56).bitwiseAND(1) == 1
    return F.when(common & (size < SHORT), F.array(*quarters)).when(
        common & (size <= MEETS_SHORT), F.array(word, *quarters)).otherwise(F.array(word))


def identity(docs: DataFrame, key: str, text: str) -> Column:
    """What tells documents apart: the key, with a hash of the text if any key repeats."""
    unique = docs.groupBy(key).count().where("count > 1").isEmpty()
    return docs[key] if unique else F.struct(docs[key].alias("key"), F.xxhash64(docs[text]).alias("text"))


def enough(shared: Column) -> Column:
    """Whether lines a and b with so many shared words can reach 0.8: it takes 4/9 of their sizes' sum."""
    return 9 * shared >= 4 * (F.col("a.size") + F.col("b.size"))


def _find_repeats(docs: DataFrame, identity: Column, text: str = "text") -> DataFrame:
    """(id, line_no) of every line to remove, with the ``identity`` of its document; lines are numbered from 0."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "line-dedup")

    def save(df: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(FREE_SHUFFLES)
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(identity.alias("id"), docs[text].alias("text"))
    levels = word_levels(rows)
    words = rows.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(WORD)).select(
        F.struct("id", "line_no").alias("at"), line_words(F.col("line"), levels).alias("words"))
    size = F.size("words")
    lines = save(words.select(
        "at", F.xxhash64("words").alias("digest"), word_bits(F.col("words")).alias("bits"), size.alias("size"),
        F.slice("words", F.lit(1), size - F.ceil(size * 0.8 - 1e-6).cast("int") + 1).alias("prefix"),
    ), "lines")
    firsts = save(lines.groupBy("digest", "bits").agg(F.min(F.struct("at", "size", "prefix")).alias("first")).select("first.*", "bits"), "firsts")

    met = firsts.select("at.*", "size", "bits", F.posexplode("prefix").alias("place", "word")).withColumn(
        "word", F.explode(meeting_points(F.col("word"), F.col("size"), F.col("bits"))))
    # at the first word that two lines share, all others they share are still to come
    to_come = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    differing = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    other_line = (F.col("a.line_no") != F.col("b.line_no")) | ~F.col("a.id").eqNullSafe(F.col("b.id"))
    may_match = enough(to_come) & (9 * differing <= F.col("a.size") + F.col("b.size")) & other_line
    candidates = save(met.alias("a").join(met.alias("b"), (F.col("a.word") == F.col("b.word")) & may_match, "left_semi").groupBy(
        "id", "line_no").agg(F.collect_list("word").alias("meet")), "candidates")

    wanted = candidates.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("line_no", "meet")).alias("wanted"))
    parts = rows.join(wanted, F.col("id").eqNullSafe(F.col("of"))).select("id", F.split("text", "\n").alias("parts"), "wanted")
    chosen = F.transform("wanted", lambda w: F.struct(
        w["line_no"].alias("line_no"), w["meet"].alias("meet"),
        F.array_distinct(F.transform(words_of(F.get("parts", w["line_no"])), lambda word: F.xxhash64(word))).alias("words")))
    whole = save(parts.select("id", F.inline(chosen)).select(F.struct("id", "line_no").alias("at"), "meet", "words"), "whole")
    summed = whole.select("at", F.size("words").alias("size"), wide_bits(F.col("words")).alias("bits"), "meet")
    sized = summed.select("at", "size", "bits", F.explode("meet").alias("word"))  # after summing, which is then done once a line
    differing = sum(F.bit_count(F.get("a.bits", F.lit(k)).bitwiseXOR(F.get("b.bits", F.lit(k)))) for k in range(WIDE))
    may_match = (9 * differing <= F.col("a.size") + F.col("b.size")) & (F.col("a.at") != F.col("b.at"))
    likely = save(sized.alias("a").join(sized.alias("b"), (F.col("a.word") == F.col("b.word")) & may_match, "left_semi").select(
        "at", "word"), "likely")
    sets = whole.select("at", F.size("words").alias("size"), "words").join(likely, "at")
    matching = (F.col("a.at") > F.col("b.at")) & enough(F.size(F.array_intersect("a.words", "b.words")))
    near = sets.alias("a").join(sets.alias("b"), (F.col("a.word") == F.col("b.word")) & matching, "left_semi").select("at")

    kept = firsts.select("at").join(near, "at", "left_anti")
    return lines.select("at").join(kept, "at", "left_anti").select("at.id", "at.line_no").distinct()


def add_removals(docs: DataFrame, key: str = "doc_id", text: str = "text", output: str = "removed", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``output``: the sorted numbers of the lines to remove, null if none."""
    own = identity(docs, key, text)
    removals = _find_repeats(docs, own, text).groupBy(F.col("id").alias("__of")).agg(F.array_sort(F.collect_list("line_no")).alias("__lines"))
    columns = [c for c in (docs.columns if keep is None else keep) if c != output]
    return docs.select(*columns, own.alias("__id")).join(removals, F.col("__id").eqNullSafe(F.col("__of")), "left").select(
        *columns, F.col("__lines").alias(output))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, line_no) of every line to remove; lines are numbered from 0."""
    return add_removals(docs, key, text, "__removed", keep=[key]).select(key, F.explode("__removed").alias("line_no"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated lines; documents that lose all their words are left out."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    kept = F.transform(F.filter(numbered, lambda x: ~F.array_contains("__removed", x["i"])), lambda x: x["line"])
    cleaned = F.when(F.col("__removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    result = add_removals(docs, key, text, "__removed").withColumn(text, cleaned)
    return result.where(F.col("__removed").isNull() | F.col(text).rlike(WORD)).select(*docs.columns)
