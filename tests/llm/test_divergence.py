"""The audit of sources against a brute-force version, on small rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value long, n string, item string"


def brute(rows: list[tuple], top: int) -> set[tuple]:
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def p(table, term):
            return 1 + 10**9 * (table[term] + 1) // (sum(table[t] for t in kept) + len(kept))

        shares = {s: {t: p(counts[lang, s], t) for t in kept} for s in sources}
        shares[None] = {t: p(whole, t) for t in kept}

        def gap(a, b, t):
            return (shares[a][t] - shares[b][t]) ** 2 // shares[b][t]

        for s in sources:
            pairs = [(-sum(gap(s, o, t) for t in kept), o) for o in sources if o != s]
            terms = [(-gap(s, None, t), t) for t in kept if counts[lang, s][t] and shares[s][t] > shares[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts whose words differ by source, with nulls, copies, empty groups and a long text."""
    rng = random.Random(11)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopq'[i // 10]}" for i in range(70)] + ["Été", "THE", "the", "naïve", "日本"]

    def text(source: int, n: int) -> str:
        return "".join(rng.choice(words[: 15 * (source + 1)]) + rng.choice([" ", "-", "1", "\n", "_"]) for _ in range(n))

    made = []
    for _ in range(160):
        source = rng.randrange(5)
        made.append((text(source, rng.randint(0, 60)), rng.choice(["en", "en", "de", None, ""]), rng.choice([f"s{source}", None])))
    return made + [made[0]] * 40 + [(None, "en", "empty"), ("", "fr", "a"), ("1 2", "fr", "b"), (text(4, 9000), "en", "s4")]


@pytest.mark.parametrize("top", [7, 200])
def test_audit_equals_brute_force(spark, rows, top):
    docs = spark.createDataFrame([(i, *r, "x", 1, "y", "z") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = divergence.audit_sources(docs, top=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == brute(rows, top)


def test_blocks_do_not_change_the_sums():
    levels = np.random.default_rng(2).integers(0, 400, (900, 4)) ** 2
    totals, whole = levels.sum(axis=0).tolist(), np.zeros((4, 4), np.int64)
    divergence.price_block(levels, totals, len(levels), whole)
    p = [[divergence.probability(c, t, len(levels)) for c in column] for column, t in zip(levels.T.tolist(), totals)]
    assert whole.tolist() == [[sum((a - b) ** 2 // b for a, b in zip(one, two)) for two in p] for one in p]


def test_no_documents_have_no_groups(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
