"""Corpus operators against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (
    bpe, fingerprints, language_model, licenses, line_dedup, line_rules, mixing, near_duplicates,
    quality_rules_model, token_files,
)

SCHEMA = "doc_id long, text string, source string, size string, score string, label string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tun", "se"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, repeats, odd white space, empty, null and one long text."""
    rng = random.Random(5)
    base = sentence(rng, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    shared = sentence(rng, 40)
    own = [sentence(rng, 30) + "\n" + shared + "\n" + sentence(rng, 25) for _ in range(4)]
    return [base, base, near, None, "", " \t\n", "one", "It's  a   TEST,\nisn't it? <|endoftext|> É x", *own,
            "again and again we go " * 8, sentence(rng, 4000), shared, "Menu | Home | News | Shop\n" + base + " tail"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_whole_text_encoding(docs, none, texts, name):
    path = tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    got = bpe.decode_tokens(bpe.encode_texts(docs, path), path)
    assert got.columns[: len(docs.columns)] == docs.columns
    for row in got.collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(none, path).count() == 0


def test_pipeline_never_encodes_and_decodes_at_once(spark, docs):
    tokenized = corpus_pipeline.tokenize(spark, docs, "")
    assert tokenized._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert tokenized.count() == docs.count()


def test_words_are_found_in_every_part_of_the_memory(monkeypatch):
    monkeypatch.setattr(bpe, "PART_ENTRIES", 50)
    rng, encoder = random.Random(4), bpe.FragmentEncoder(bpe.read_definition(tokenizer_file("word_bpe_49k.json")))
    texts = [sentence(rng, 60) for _ in range(20)]  # made-up words
    ids = [encoder.encode([t.encode()])[0] for t in texts]
    assert len(encoder.spaced.parts) > 3
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    encoder.tokenizer = None
    assert encoder.encode([t.encode() for t in texts]) == ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_memory_is_bounded(name, monkeypatch):
    # Made-up texts: long ones without spaces, which repeat, and many short words.
    monkeypatch.setattr(bpe, "CACHE_BYTES", 1 << 20)
    rng, encoder = random.Random(8), bpe.FragmentEncoder(bpe.read_definition(tokenizer_file(name)))
    for _ in range(12):
        texts = ["".join(rng.choices("日本語の文字は空白がない。", k=2000)) for _ in range(40)] * 2 + [sentence(rng, 3000)]
        ids = encoder.encode([t.encode() for t in texts])
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        kept = [*encoder.fragments.items(), *encoder.spaced.items()]
        assert sum(len(a) + len(b) + bpe.ENTRY_BYTES for a, b in kept) == encoder.held < 3 << 20
        assert all(len(a) <= bpe.LONGEST_KEPT for a, _ in kept)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_take_little_memory_and_known_ones_no_tokenizer(name):
    # Made-up words, between them white space of every kind and length.
    rng, encoder = random.Random(3), bpe.FragmentEncoder(bpe.read_definition(tokenizer_file(name)))
    gaps = [" "] * 20 + ["  ", "   ", " \n", "\n ", "\n\n", "\t", "\u00a0", " \u00a0", " \u2003", "\u3000 ", " \x1c", " \u201c", ", ", "' ", " '"]
    texts = ["".join(rng.choice(gaps) + sentence(rng, 1) + rng.choice(["", "é", "7"]) for _ in range(60)) + rng.choice(["", " ", "  "])
             for _ in range(300)] + ["", " ", "é ", "é  "]
    ids = encoder.encode([t.encode() for t in texts])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    known = len([*encoder.fragments.items(), *encoder.spaced.items()])
    assert encoder.held < 64 * known
    encoder.tokenizer = None
    assert encoder.encode([t.encode() for t in texts if max(map(len, t.split(" "))) < 30]) == [
        i for i, t in zip(ids, texts) if max(map(len, t.split(" "))) < 30]


def test_token_files_round_trip(spark, docs, texts, none, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/files", path, 2)
    start = 0
    for row in token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(none, f"{scratch}/empty", path, 2)
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 40, 5000])
def test_code_lengths_fill_the_code_space(n):
    counts = np.random.default_rng(n).zipf(1.2, n).clip(1, 10**12)
    lengths = token_files.code_lengths(counts, 16)
    assert lengths.max() <= 16 and (n == 1 or (0.5**lengths).sum() == 1)


def test_line_rules(docs, none, texts):
    for row in line_rules.judge_documents(docs).collect():
        text, words = texts[row.doc_id] or "", words_of(texts[row.doc_id])
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = {r.doc_id: r for r in line_rules.keep_clean_documents(docs).collect()}
    assert {0, 1, 2, 8, 9}.issubset(kept) and not {3, 4, 5, 6, 12} & set(kept)
    assert "Menu" not in kept[15].text and kept[0].size == "x"
    assert line_rules.keep_clean_documents(none).count() == 0


def test_only_lines_of_boilerplate_fail(spark):
    clean = ["The design in this old village is older than its church.", "She wrote javascript for the museum at night.",
             "The catalog in the hall lists all of them.", "Readers who subscribe early get the first print."]
    furniture = ["Log in", "Read more.", "Sign in / Register", "Please enable JavaScript in your browser.",
                 "© 2020 Some Body Inc. All rights reserved.", "Privacy Policy - Terms of Use - Help", "SUBSCRIBE"]
    text = "\n".join(line for pair in zip(clean + clean, furniture) for line in pair)
    row = line_rules.judge_documents(spark.createDataFrame([(text,)], "text string")).first()
    assert row.clean_text.split("\n") == (clean + clean)[: len(furniture)]
    alone = spark.createDataFrame([(clean[0],)], "text string")
    assert line_rules.keep_clean_documents(alone).first().text == clean[0]


def test_repeated_lines(docs, none, texts):
    earlier, expected = [], set()
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = set(words_of(line))
            if words:
                if any(5 * len(words & e) >= 4 * len(words | e) for e in earlier):
                    expected.add((i, n))
                earlier.append(words)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == expected
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert 1 not in left and 2 not in left and left[8] == texts[8] and left[3] is None
    assert line_dedup.repeated_lines(none).count() == 0


def test_line_words_are_plain_numbers(spark):
    levels = F.array(F.lit(0).cast("bigint"))
    words = spark.range(1).select(line_dedup.line_words(F.lit("b a\tb  c "), levels).alias("words"))
    assert not words.schema["words"].dataType.containsNull  # Spark sorts such arrays without boxing
    assert len(words.first().words) == 3


def test_repeated_lines_of_common_words(spark):
    """Lines drawn from few words, of all lengths around those that meet at parts of their summaries."""
    rng, earlier, expected, rows = random.Random(5), [], set(), []
    vocabulary = [f"w{i}" for i in range(30)]
    for i in range(400):
        words = set(rng.sample(vocabulary, rng.randint(3, 24)))
        if i % 3 == 0 and earlier:  # some lines differ from an earlier one by a word or two
            words = set(rng.choice(earlier)) ^ set(rng.sample(vocabulary, rng.randint(1, 3)))
        if any(5 * len(words & e) >= 4 * len(words | e) for e in earlier):
            expected.add((i, 0))
        earlier.append(words)
        rows.append((i, " ".join(sorted(words))))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50


def test_texts_that_share_a_key_keep_their_own_lines(spark):
    rows = [(1, "one line that comes again later"), (2, "first words of this text\none line that comes again later"),
            (2, "other words entirely\nunique words that stand only here"), (None, "a"), (None, "b\na")]
    left = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [r.text for r in left.collect()]
    assert {"first words of this text", rows[2][1], rows[0][1]} <= set(texts)
    assert sorted("\n".join(t for t in texts if len(t) < 4).split("\n")) == ["a", "b"]


def test_near_duplicates(docs, none, texts):
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.find_near_duplicates(docs).collect()}
    for i, s in enumerate(sets):
        links = [j for j, o in enumerate(sets) if j != i and (
            (texts[i] or "") == (texts[j] or "") or s | o and 5 * len(s & o) >= 4 * len(s | o))]
        assert got[i] == (min([i, *links]), len(links)), i
    assert {0, 1, 2, 15} & {r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()} == {0}
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_texts_that_share_a_key_are_judged_apart(spark):
    a, b, c = (sentence(random.Random(i), 60) for i in range(3))
    rows = [(1, a), (5, a + " tail"), (5, b), (5, c), (5, c), (7, b), (None, a)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (5, b), (5, c), (None, a)], key=str)


def test_large_group_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    words = sentence(random.Random(1), 300).split()
    rows = [(i, " ".join([*words[:i], f"w{i}", *words[i + 1 :]])) for i in range(60)]  # each with one word changed
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_fingerprints_keep_the_rightmost_smallest_hash():
    winnower, rng = fingerprints.Winnower(4, 5), random.Random(3)
    for _ in range(200):
        raw = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 50)))
        hashes = winnower.gram_hashes(raw).tolist()
        width = min(5, len(hashes))
        expected = {max(p for p in range(i, i + width) if hashes[p] == min(hashes[i : i + width]))
                    for i in range(len(hashes) - width + 1)}
        assert winnower.select(raw)[1].tolist() == sorted(expected)


def test_fingerprints_of_rows(docs, none, texts):
    found = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(docs).collect()}
    assert found[0] == found[1] and found[3].hashes == found[4].hashes == []
    assert set(found[0].hashes) & set(found[15].hashes)
    assert fingerprints.add_fingerprints(none).count() == 0


def test_short_texts_that_share_half_match(spark):
    rng = random.Random(4)
    rows = []
    for n in range(50, 301, 2):
        a, b = sentence(rng, 150)[:n], sentence(rng, 150)[:n]
        rows.append((a, a[: n // 2] + b[n // 2 :]))
    pairs = fingerprints.add_fingerprints(spark.createDataFrame(rows, "text string, edited string"))
    pairs = fingerprints.add_fingerprints(pairs, "edited", "other")
    near = fingerprints.likeness(pairs["fingerprint.hashes"], pairs["other.hashes"])
    assert pairs.where(near == 0).count() == 0


def test_mix_meets_targets(docs, none):
    queue = mixing.queue_documents(docs).collect()
    for source in {r.source for r in queue}:
        own = [r for r in queue if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
    assert sum({r.source: r.target for r in queue}.values()) == pytest.approx(1.5 * sum(r["size"] for r in queue))
    assert sorted(queue) == sorted(mixing.queue_documents(docs.repartition(2)).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in queue)
    assert mixing.queue_documents(none).count() == 0


def test_license_templates(spark, none):
    rows = [(1, "This work is licensed under the Apache License, Version 2.0."), (2, "Licensed under the Apache License"),
            (3, "Copyright (c) 2020 Some Body. All rights reserved."), (4, None), (5, "CC-BY cc by")]
    found = {r.doc_id: {m.label for m in r.licenses.matches}
             for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: {"apache-2.0"}, 2: set(), 3: {"copyright-notice", "reserved"}, 4: set(), 5: {"cc-by"}}
    assert licenses.scan_licenses(none).count() == 0


def test_license_texts_and_file_headers():
    scanner = licenses.LicenseScanner()

    def labels(text: str) -> set[str]:
        return {m["label"] for m in scanner.scan(text.encode())["matches"] if m["template"]}

    def filled(template: str) -> str:
        return re.sub(r"<\d+>", "somebody", re.sub(r"\[[^\]]+\]", "", template))

    mit = filled(licenses.TEMPLATES["mit-text"])
    assert labels(mit) == {"mit-text"}
    assert labels(mit.replace("the software is provided", "the software shall be used for good not evil the software is provided")) == set()
    assert labels(mit[: mit.index("the above copyright")]) == set()
    for name in ["isc", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "mpl-2.0", "apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0"]:
        assert f"{name}-text" in labels(filled(licenses.TEMPLATES[f"{name}-text"])), name
    header = """ * it under the terms of the GNU {} as published by
     * the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    assert labels(header.format("General Public License", 3)) == {"gpl-3.0"}
    assert labels(header.format("General Public License", 2)) == {"gpl-2.0"}
    assert labels(header.format("Lesser General Public License", 2.1)) == {"lgpl-2.1"}
    assert labels("under the terms of version 2 of the GNU General Public License") == {"gpl-2.0"}
    assert labels("Licensed under the MIT License.") == labels("// SPDX-License-Identifier: MIT") == {"mit"}
    assert labels("Creative Commons Attribution 4.0 International License") == {"cc-by-4.0"}
    assert labels("Photo: CC BY-SA 3.0") == labels("Creative Commons Attribution-ShareAlike 3.0 Unported") == {"cc-by-sa-3.0"}
    assert labels("GNU General Public License v3.0") == labels("SPDX-License-Identifier: GPL-3.0-or-later") == {"gpl-3.0"}
    assert labels("GNU Lesser General Public License, version 2.1") == {"lgpl-2.1"}
    assert labels("the general public may attend; attribution 4.0") == set()
    assert labels("This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.") == {"mpl-2.0"}


def test_language_model(docs, none, texts):
    model = language_model.LanguageModel(docs)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    counts = Counter(w for t in texts for w in words_of((t or "").lower()))  # no capitals beyond A-Z repeat here
    counts["\n"] = len(texts)
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (total, distinct)
    base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*words_of(texts[0]), "\n"])
    assert rows[0].base_score == pytest.approx(base) and rows[0].n_known == len(words_of(texts[0])) + 1
    assert rows[0].score == rows[1].score and rows[13].score < rows[0].score < rows[4].score < 0
    walk = language_model.Traversal(language_model.BackoffAutomaton(model.grams))
    assert (10.0 ** walk.log.reshape(-1, 256)).sum(1) == pytest.approx(1, abs=1e-5)
    blank = language_model.LanguageModel(none)
    assert language_model.score_texts(docs, blank).count() == len(texts)


@pytest.mark.parametrize("share", [0, 1e-3, 0.02, 1])
def test_language_model_uses_every_gram(docs, texts, monkeypatch, share):
    monkeypatch.setattr(language_model, "STATE_SHARE", share)
    size, arcs = language_model.ORDER - 1, {}
    raw = [b"\xff" * size + re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode() + b"\xff" for t in texts]
    for t in raw[::2]:
        for i in range(size, len(t)):
            for k in range(size + 1):
                arcs.setdefault(t[i - k : i], Counter())[t[i]] += 1

    def chance(context: bytes, byte: int) -> float:
        lower = chance(context[1:], byte) if context else 1 / 256
        if context not in arcs:
            return lower
        own, total = arcs[context], sum(arcs[context].values())
        return (max(own[byte] - 0.75, 0) + 0.75 * len(own) * lower) / total

    model = language_model.LanguageModel(docs.where("doc_id % 2 = 0"))
    for row in language_model.score_texts(docs, model).collect():
        t = raw[row.doc_id]
        expected = sum(np.log10(chance(t[i - size : i], t[i])) for i in range(size, len(t)))
        assert row.score == pytest.approx(expected, rel=1e-5), row.doc_id


def test_language_model_keeps_only_arcs_in_memory(docs, monkeypatch):
    monkeypatch.setattr(language_model, "STATE_SHARE", 0)
    automaton = language_model.BackoffAutomaton(language_model.LanguageModel(docs).grams)
    states, arcs = len(automaton.fallback), len(automaton.arc_log)
    held = sum(v.nbytes for v in vars(language_model.Traversal(automaton)).values() if isinstance(v, np.ndarray))
    assert states > 1000 and held < 100 * states + 20 * arcs


def test_language_model_counts_in_bounded_memory(texts, monkeypatch):
    def counts() -> tuple[Counter, int]:
        total, rows = Counter(), 0
        for batch in language_model._count_corpus(pa.RecordBatch.from_arrays([pa.array([t], pa.string())], ["text"]) for t in texts):
            rows += batch.num_rows
            for kind, key, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[kind, key] += n
        return total, rows

    whole, rows = counts()
    monkeypatch.setattr(language_model, "COUNTED_KEYS", 50)
    parts, more = counts()
    assert parts == whole and more > rows == len(whole)


def test_quality_rules_learn_held_out_labels(spark, none):
    rng = random.Random(8)
    rows = [(i, " ".join(w + "#$%"[: 3 * (i % 2)] for w in sentence(rng, 40).split()), 1 - i % 2) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules_model.fit_rules(labelled.where("doc_id < 200"))
    scored = quality_rules_model.score_documents(labelled.where("doc_id >= 200"), model).collect()
    assert model.rules and all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    unfit = quality_rules_model.fit_rules(labelled.limit(0))
    assert {r.score for r in quality_rules_model.score_documents(labelled, unfit).collect()} == {0.5}
