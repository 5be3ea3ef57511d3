"""Phrase mining against a brute-force count, on small rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from quarry.llm import collocations
from quarry.llm.word_split import split_words

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, words string, score string"


def pieces(text: str | None) -> list[list[str]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def brute(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for words in pieces(text):
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    best = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        if any(100 * m >= 50 * a for (other, longer), m in counts.items()
               if other == lang and m >= least and len(longer) > len(words) and words in (longer[:2], longer[1:])):
            continue
        cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])]]
        score, _, l, r = min(cuts)
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, found in best.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words in two languages, with copies, odd spaces, breaks, nulls and a long text."""
    rng = random.Random(3)
    words = ["Red", "red", "CAR", "car", "ünd", "Ünd", "of", "the", "New", "York", "new york", "<b>", "x\x01y", "it's", "🙂"]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; ", "\r\n"]) for _ in range(n))

    made = [(text(rng.randint(0, 40)), rng.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    return made + [made[0]] * 30 + [(None, "en"), ("", None), (" \t\n.", "fr"), (text(6000), "en"), ("a a a a", "fr")]


@pytest.mark.parametrize("least", [3, 10])
def test_phrases_equal_brute_force(spark, rows, least):
    docs = spark.createDataFrame([(i, t, lang, "x", 1, "y", "z") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(7)
    for top in (5, 2000):
        found = collocations.mine_collocations(docs, min_count=least, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in found.collect()} == brute(rows, least, top)


def test_no_documents_have_no_phrases(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations.mine_collocations(none).count() == 0
    assert collocations.mine_collocations(spark.createDataFrame([(1, None, None, "", 1, "", "")], SCHEMA)).count() == 0


def test_score_of_large_counts_is_exact(spark):
    # 10**6 * a * a passes 64 bits here
    df = spark.createDataFrame([(3_000_000_019, 3_000_000_020, 9_000_000_001)], "a long, l long, r long")
    assert df.select(collocations.score(df.a, df.l, df.r)).first()[0] == 10**6 * 3_000_000_019**2 // (3_000_000_020 * 9_000_000_001)


def test_words_keep_to_their_texts():
    words = split_words(pa.array(["Ab c", None, "", "c,d ab", "c"]), collocations.BETWEEN, collocations.BREAKS)
    assert [words.distinct[i].as_py() for i in words.ids.tolist()] == [b"ab", b"c", b"c", b"d", b"ab", b"c"]
    assert words.row.tolist() == [0, 0, 3, 3, 3, 4]
    assert words.joined.tolist() == [True, False, False, True, False, False]
