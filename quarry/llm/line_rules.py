"""Quality rules for web text, line by line and then for the whole document.

Lines that look like markup noise, navigation or boilerplate are removed first; a document is then
rejected if that takes too much of its text. Two whole-document rules come before: too few words,
and too many words in repeated passages. Everything is built from Spark's own functions.

A null text counts as empty. Empty texts have no words and are rejected. Each row is judged by
itself, so repeated rows get the same verdict, and all columns of the input pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.values import with_value

#: Between words there is white space: the space, and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MAX_REMOVED_SHARE = 0.3

#: A line fails when more than this share of its words carries the mark in question.
MAX_SYMBOLS_PER_WORD = 0.3
MAX_SEPARATORS_PER_WORD = 0.2
MAX_SHOUTS_PER_WORD = 0.3

#: Wording of page furniture, in whole words; a short line fails when it makes up most of its words.
BOILERPLATE = (
    r"(?<![\p{L}\p{N}])("
    r"cookie policy|privacy policy|terms of (use|service)|((copyright|©|\(c\)).*)?all rights reserved|"
    r"((please )?(enable|activate|turn on) )?javascript( is (disabled|required))?( in your browser)?|"
    r"sign (in|up)|log in|subscribe( to our newsletter)?|read more|click here|share this|skip to content|powered by"
    r")(?![\p{L}\p{N}])"
)
BOILERPLATE_MAX_WORDS = 12
SPOKEN_WORD = r"[\p{L}\p{N}][^\x20\x09-\x0D]*"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; where only spaces part them, no regular expression is needed."""
    parts = F.when(text.rlike(r"[\x09-\x0D]"), F.split(text, r"[\x20\x09-\x0D]+")).otherwise(F.split(text, " "))
    return F.array_remove(parts, "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds at least twice.

    Runs are compared by a 64-bit hash. Texts without a repeat, the usual case, stop after one
    distinct count; otherwise runs are sorted by hash so that equal ones are neighbours.
    """
    def runs(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])
        )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = with_value(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, k: (F.get(o, k - 1)["h"] == x["h"]) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"],
        )))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + window - F.greatest(i, a["end"])).alias("n"), (i + window).alias("end")),
            lambda a: a["n"],
        )

    return F.when(F.size(words) < window, F.lit(0)).otherwise(
        with_value(runs(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def mostly_boilerplate(line: Column) -> Column:
    """Whether page furniture makes up more than half of a line's words; bare punctuation is no word."""
    return with_value(F.lower(line), lambda low: low.rlike(BOILERPLATE) & (
        2 * F.regexp_count(F.regexp_replace(low, BOILERPLATE, " "), F.lit(SPOKEN_WORD)) < F.regexp_count(low, F.lit(SPOKEN_WORD))
    ))


def line_passes(line: Column) -> Column:
    """Whether a line reads as text: no symbol noise, menu separators, shouting or page furniture."""
    return with_value(F.regexp_count(line, F.lit(WORD)), lambda n_words: ~(
        (F.regexp_count(line, F.lit(r"[#*$%&<>]")) > MAX_SYMBOLS_PER_WORD * n_words)
        | (F.regexp_count(line, F.lit(r"\|")) > MAX_SEPARATORS_PER_WORD * n_words)
        | (F.regexp_count(line, F.lit("!")) > MAX_SHOUTS_PER_WORD * n_words)
        | ((n_words <= BOILERPLATE_MAX_WORDS) & mostly_boilerplate(line))
    ))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word statistics, the cleaned text and the verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text (the
    lines that pass) and kept. Columns of ``docs`` with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    filled = F.filter(lines, lambda line: line.rlike(WORD))
    counted = docs.withColumns({
        "clean_text": F.array_join(F.filter(lines, line_passes), "\n"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("bigint"),
        "n_dup_lines": with_value(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_words": with_value(words_of(whole), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n"),
            F.length(F.array_join(w, "")).cast("bigint").alias("chars"),
            repeated_words(w).cast("bigint").alias("repeated"),
        )),
    })
    counted = counted.withColumns({
        "word_chars": F.col("n_words.chars"), "n_repeat_words": F.col("n_words.repeated"), "n_words": F.col("n_words.n")
    })
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    left = F.length("clean_text") >= (1 - MAX_REMOVED_SHARE) * F.length(whole)
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive).withColumn(
        "kept", ~F.col("base_failed") & left
    )


def keep_clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their failed lines removed; columns as in ``docs``."""
    judged = judge_documents(docs.withColumn("__row", F.struct(*docs.columns)), text)
    return judged.where("kept").select(
        *[F.col("clean_text" if c == text else f"__row.{c}").alias(c) for c in docs.columns]
    )
