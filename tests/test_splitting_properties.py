"""Splitting rules checked against a direct emulation of split-then-drop-trailing-empties."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import csv_fields, word_tokens


def split_dropping_trailing(text: str | None, sep: str) -> list[str]:
    """Split at every ``sep``; an empty text is one empty field; trailing empty fields go."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ALPHABET = st.sampled_from([" ", ",", "a", "b", "\t", "é", "\U0001F600", "​", "\r"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_rules_match_emulation(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    rows = df.select("i", word_tokens(F.col("text")).alias("w"), csv_fields(F.col("text")).alias("c")).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["w"] == split_dropping_trailing(text, " "), (text, r["w"])
        if text is not None:
            assert r["c"] == split_dropping_trailing(text, ","), (text, r["c"])


DECIMAL = __import__("re").compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_rating_line(text: str):
    """Records of one ratings line, or None when the line is malformed."""
    fields = split_dropping_trailing(text, ",")
    if len(fields) % 4 in (1, 2):
        return None
    records = []
    for k in range(0, len(fields), 4):
        raw = fields[k + 2].strip("".join(chr(c) for c in range(0x21)))
        if not DECIMAL.fullmatch(raw) or abs(float(raw)) == float("inf"):
            return None
        records.append((k // 4, fields[k], fields[k + 1], float(raw)))
    return records


# Made-up field values: ids, valid and invalid ratings, blanks.
FIELDS = st.sampled_from(["p1", "u1", "4", "4.0", " 5 ", "NaN", "x", "", "1e999", "-2.5", ".5", "7.", "\t3\r"])
LINES = st.lists(st.lists(FIELDS, max_size=9).map(",".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_rating_lines_match_emulation(spark, texts):
    from quarry.sources import rating_lines as RL

    lines = spark.createDataFrame(
        [(i, "f", i, t) for i, t in enumerate(texts)], "line_id long, source_file string, line_no long, text string"
    )
    classified = RL.classify_rating_lines(lines)
    bad = {r["line_id"] for r in RL.malformed_lines(classified).collect()}
    got = sorted(tuple(r) for r in RL.rating_records(classified).collect())
    want_bad = {i for i, t in enumerate(texts) if parse_rating_line(t) is None}
    want = sorted((i, *rec) for i, t in enumerate(texts) for rec in (parse_rating_line(t) or []))
    assert bad == want_bad
    assert got == want


def parse_point_line(text: str):
    """(coordinates, label) of one labelled-point line, or None when it is malformed."""
    fields = split_dropping_trailing(text, ",")
    if len(fields) < 2:
        return None
    coords = []
    for f in fields[:-1]:
        raw = f.strip("".join(chr(c) for c in range(0x21)))
        if not DECIMAL.fullmatch(raw) or abs(float(raw)) == float("inf"):
            return None
        coords.append(float(raw))
    label = fields[-1]
    if not __import__("re").fullmatch(r"[+-]?[0-9]+", label) or not -(2**31) <= int(label) < 2**31:
        return None
    return coords, int(label)


# Made-up coordinate and label fields, valid and invalid.
POINT_FIELDS = st.sampled_from(["1", "2.5", " 3", "4.07e+01", "n/a", "", "-0", "1e999", "7", "99999999999", " 1 "])
POINT_LINES = st.lists(st.lists(POINT_FIELDS, max_size=5).map(",".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(POINT_LINES)
def test_point_lines_match_emulation(spark, texts):
    from collections import Counter

    from quarry.sources import point_lines as P

    lines = spark.createDataFrame(
        [(i, "f", i, t) for i, t in enumerate(texts)], "line_id long, source_file string, line_no long, text string"
    )
    got = {r["point_id"]: (list(r["features"]), r["cluster_id"]) for r in P.points(P.classify_point_lines(lines)).collect()}
    parsed = {i: parse_point_line(t) for i, t in enumerate(texts)}
    dims = Counter(len(p[0]) for p in parsed.values() if p is not None)
    want = {}
    if dims:
        dim = sorted(dims.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        want = {i: (p[0], p[1]) for i, p in parsed.items() if p is not None and len(p[0]) == dim}
    assert got == want
