"""Language-model scores from a weighted backoff automaton.

The model predicts each byte of a text from the bytes before it. Counts of byte n-grams over all
training texts are smoothed by absolute discounting. Every frequent context is a state; its arcs carry
the log probability of a next byte and lead to the longest state known then. A byte without an arc
takes the state's failure arc, which costs the state's backoff weight and leads to the context without
its first byte. One pass over a text carries the state along and adds up log probabilities.

Every n-gram of the training texts counts, single ones too. Only frequent contexts travel to the tasks,
each with all its arcs. The others stay distributed: where a text leaves the frequent contexts, its
n-grams are joined with them, and the score is corrected to that of the whole model.

Beside it stands a plain word model with add-one smoothing. Its counts know no bound, so they stay
distributed: only frequent words travel to the tasks, and the others are joined. Words are compared
by a 64-bit hash. A-Z is lower-cased; a null text counts as empty, and repeated rows are scored each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import raw_values, slices
from quarry.llm.words import WordHasher
from quarry.session import run_folder

ORDER = 6
DISCOUNT = 0.75
END = 0xFF  # never occurs in UTF-8; ends a text and fills the context before it

#: Words with at least this share of all tokens are looked up in tasks; there are at most 1 / share.
FREQUENT_SHARE = 2e-6
#: Contexts before at least this share of all bytes are states of the automaton.
STATE_SHARE = 1e-6
PART_BYTES = 1 << 20
#: A task hands its counts on when it holds more distinct keys than this.
COUNTED_KEYS = 1 << 21


class _Counter:
    """Counts of 64-bit keys, merged whenever as many new ones have gathered."""

    def __init__(self):
        self.keys, self.counts, self.waiting, self.size = [], [], 0, 0

    def add(self, keys: np.ndarray) -> None:
        distinct, n = np.unique(keys, return_counts=True)
        self.keys.append(distinct)
        self.counts.append(n)
        self.waiting += len(distinct)
        if self.waiting > max(self.size, COUNTED_KEYS // 2):
            self._keep(*self.take())

    def _keep(self, key: np.ndarray, count: np.ndarray) -> None:
        self.keys, self.counts, self.size = [key], [count], len(key)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys with their counts; the counter is empty then."""
        if not self.keys:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        key, count = np.concatenate(self.keys), np.concatenate(self.counts)
        self.keys, self.counts, self.waiting, self.size = [], [], 0, 0
        order = np.argsort(key)
        key, count = key[order], count[order]
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        return key[first], np.add.reduceat(count, first)


def byte_grams(texts: list[bytes]) -> np.ndarray:
    """For every byte of every text, and its end, the last ``ORDER`` bytes as one number."""
    fill = bytes([END])
    data = np.frombuffer(b"".join(fill * (ORDER - 1) + t + fill for t in texts), np.uint8)
    key = np.zeros(len(data) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        key = (key << np.uint64(8)) | data[k : len(data) - ORDER + 1 + k]
    starts = np.cumsum([0] + [len(t) + ORDER for t in texts[:-1]])
    inner = np.ones(len(key), bool)  # windows that reach into the next text's filling are no events
    for k in range(1, ORDER):
        inner[starts[1:] - k] = False
    return key[inner]


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams (kind 0) and words (kind 1); a key comes again when a counter was full in between."""
    counters, hasher = (_Counter(), _Counter()), WordHasher()

    def emptied(kind: int) -> Iterator[pa.RecordBatch]:
        key, count = counters[kind].take()
        for i in range(0, len(key), 1 << 16):
            part = key[i : i + (1 << 16)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(count[i : i + (1 << 16)])],
                ["kind", "key", "n"])

    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            texts = [t.lower() for t in raw_values(part.column("text"))]
            counters[0].add(byte_grams(texts))
            counters[1].add(hasher(texts)[0])
            for kind, counter in enumerate(counters):
                if counter.size > COUNTED_KEYS:
                    yield from emptied(kind)
    for kind in range(len(counters)):
        yield from emptied(kind)


class BackoffAutomaton:
    """States, arcs and failure arcs, from rows (order, gram, n, total).

    ``n`` is how often a gram occurs, ``total`` how often its context does. A context comes with all
    its grams, and so do its shorter ends. States are numbered by context length; state 0 is the empty
    context, which has an arc for every byte. Each other state has its failure arc, ``fallback`` with
    log weight ``penalty``. Arcs are sorted by state. ``begins`` are the states after 0, 1, ... bytes of
    the filling before a text.
    """

    def __init__(self, grams: np.ndarray):
        grams = grams[np.lexsort((grams[:, 1], grams[:, 0]))]
        single, root = grams[grams[:, 0] == 1], np.zeros(256)
        root[single[:, 1]] = (single[:, 2] - DISCOUNT) / single[:, 3]
        arcs, chances = [np.arange(256)], [root + (1 - root.sum()) / 256]
        contexts, owners, weights, fallback = [np.zeros(1, np.int64)], [np.zeros(256, np.int64)], [np.ones(1)], [np.zeros(1, np.int64)]
        first = [0, 1]
        for order in range(2, ORDER + 1):
            _, gram, n, total = grams[grams[:, 0] == order].T
            own, shorter = (n - DISCOUNT) / total, (1 << (8 * (order - 1))) - 1
            known, place = np.unique(gram >> 8, return_inverse=True)
            left = 1 - np.bincount(place, own, len(known))
            chances.append(own + left[place] * chances[-1][np.searchsorted(arcs[-1], gram & shorter)])
            fallback.append(first[-2] + np.searchsorted(contexts[-1], known & (shorter >> 8)))
            arcs.append(gram)
            contexts.append(known)
            owners.append(first[-1] + place)
            weights.append(left)
            first.append(first[-1] + len(known))

        def longest(length: int, ends: np.ndarray) -> np.ndarray:
            """The states of the longest known ends, of up to ``length`` bytes."""
            state = np.zeros(len(ends), np.int64)
            for k in range(1, length + 1):
                end = ends & ((1 << (8 * k)) - 1)
                place = np.searchsorted(contexts[k], end)
                state = np.where(np.append(contexts[k], -1)[place] == end, first[k] + place, state)
            return state

        targets = [longest(min(k + 1, ORDER - 1), gram) for k, gram in enumerate(arcs)]
        self.begins = [int(longest(k, np.array([(1 << (8 * k)) - 1]))[0]) for k in range(ORDER)]
        self.lengths = np.repeat(np.arange(ORDER), [len(c) for c in contexts]).astype(np.int32)
        self.arc_state, self.arc_byte = np.concatenate(owners).astype(np.int32), (np.concatenate(arcs) & 255).astype(np.uint8)
        self.arc_log, self.arc_target = np.log10(np.concatenate(chances)).astype(np.float32), np.concatenate(targets).astype(np.int32)
        self.fallback, self.penalty = np.concatenate(fallback).astype(np.int32), np.log10(np.concatenate(weights)).astype(np.float32)


_TO_TOP = np.array([63 - byte % 64 for byte in range(256)], np.uint64)


class Traversal:
    """Runs an automaton over texts.

    Only the arcs are kept, with 256 bits per state that tell which bytes have one; a full table of next
    bytes would take 2 KB per state in every task. An arc is found by counting the bits before its own.

    A state only depends on the last ``ORDER - 1`` bytes. Long texts are therefore read in lanes side
    by side, each of which first picks up its state from the bytes before it.
    """

    LANE = 512

    def __init__(self, automaton: BackoffAutomaton):
        a = automaton
        quarter = 4 * a.arc_state.astype(np.int64) + (a.arc_byte >> 6)  # ascending, 64 bits each
        self.bits = np.zeros(4 * len(a.fallback), np.uint64)
        np.bitwise_or.at(self.bits, quarter, np.uint64(1) << (a.arc_byte & 63).astype(np.uint64))
        self.before = np.searchsorted(quarter, np.arange(len(self.bits))) - 1
        self.arc_log, self.target, self.begins = a.arc_log, a.arc_target.astype(np.int64), a.begins
        self.fallback, self.penalty, self.lengths = a.fallback.astype(np.int64), a.penalty, a.lengths
        self.full = np.searchsorted(a.lengths, ORDER - 1)  # the first state of full length

    @property
    def log(self) -> np.ndarray:
        """The log10 probability of every byte in every state, one state after the other."""
        return self.follow(np.repeat(np.arange(len(self.fallback)), 256), np.tile(np.arange(256), len(self.fallback)))[0]

    def follow(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each next byte, and the state it leads to."""
        quarter = (state << 2) + (byte >> 6)
        bits = self.bits[quarter] << _TO_TOP[byte]  # the byte's own bit is now the highest
        arc = self.before[quarter] + np.bitwise_count(bits)
        log, target = self.arc_log[arc], self.target[arc]
        missing = np.flatnonzero(bits.view(np.int64) >= 0)
        if len(missing):
            left = state[missing]
            logs, target[missing] = self.follow(self.fallback[left], byte[missing])
            log[missing] = logs + self.penalty[left]
        return log, target

    def approach(self, step: int, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The states after one more of the ``ORDER - 1`` bytes before a lane, which may be filling."""
        return np.where(byte == END, self.begins[step + 1], self.follow(state, byte)[1])

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For n-grams of full length, the length of the state before the last byte and that byte's log10 probability."""
        state = np.zeros(len(grams), np.int64)
        for step in range(ORDER - 1):
            state = self.approach(step, state, (grams >> (8 * (ORDER - 1 - step))) & 255)
        return self.lengths[state], self.follow(state, grams & 255)[0]

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text and its end, and the n-grams whose context is no state.

        The n-grams are in order of the texts; the last result says where those of each text end.
        """
        fill, before = bytes([END]), ORDER - 1
        data = np.frombuffer(b"".join(fill * before + t + fill for t in texts), np.uint8)
        events = np.array([len(t) + 1 for t in texts])
        lanes = -(-events // self.LANE)
        text = np.repeat(np.arange(len(texts)), lanes)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = np.repeat(np.cumsum(events + before) - events - before, lanes) + turn * self.LANE
        length = np.minimum(events[text] - turn * self.LANE, self.LANE) + before
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0]), side="left") if len(length) else []
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        owners, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for step, n in enumerate(active):
            byte = data[start[:n] + step].astype(np.int64)
            if step < before:
                state[:n] = self.approach(step, state[:n], byte)
                continue
            short = np.flatnonzero(state[:n] < self.full)
            owners.append(text[short])
            places.append(start[short] + step)
            log, state[:n] = self.follow(state[:n], byte)
            total[:n] += log
        owner, place = np.concatenate(owners), np.concatenate(places)
        place = place[np.argsort(owner, kind="stable")]
        grams = np.zeros(len(place), np.int64)
        for k in range(ORDER):
            grams = (grams << 8) | data[place - before + k]
        return np.bincount(text, total, len(texts)), grams, np.cumsum(np.bincount(owner, minlength=len(texts)))


class LanguageModel:
    """Counts of a corpus, and the automaton's n-grams.

    ``words`` has (key, n) of every word; ``tokens`` is the number of all tokens, one end for each
    of the ``texts`` included; ``vocabulary`` that of distinct ones. ``grams`` are the n-grams of the
    frequent contexts; ``contexts`` has (length, context, total, arcs) of all others, where ``arcs``
    maps each next byte to its count.
    """

    def __init__(self, docs: DataFrame, text: str = "text"):
        spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
        texts = docs.select(F.col(text).alias("text"))
        self.texts = texts.count()
        texts.mapInArrow(_count_corpus, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(
            F.sum("n").alias("n")).write.partitionBy("kind").parquet(f"{folder}/counts")
        counts = spark.read.schema("key bigint, n bigint, kind int").parquet(f"{folder}/counts")
        self.words = counts.where("kind = 1").select("key", "n")
        distinct, total = self.words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        self.tokens, self.vocabulary = total + self.texts, distinct + (self.texts > 0)
        full = counts.where("kind = 0")
        grams = full.select(F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("order"), "key", "n")
        masks = F.array(*[F.lit((1 << (8 * k)) - 1) for k in range(1, ORDER + 1)])
        grams = grams.groupBy("order", F.col("key").bitwiseAND(F.get(masks, F.col("order") - 1)).alias("gram")).agg(
            F.sum("n").alias("n"))
        grams.groupBy((F.col("order") - 1).alias("length"), F.shiftright("gram", 8).alias("context")).agg(
            F.sum("n").alias("total"),
            F.map_from_entries(F.collect_list(F.struct(F.col("gram").bitwiseAND(F.lit(255)).cast("int"), "n"))).alias("arcs"),
        ).write.parquet(f"{folder}/contexts")
        contexts = spark.read.parquet(f"{folder}/contexts")
        events = contexts.where("length = 0").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        frequent = F.col("total") >= STATE_SHARE * events
        self.contexts = contexts.where(~frequent)
        states = contexts.where(frequent).select("length", "context", "total", F.explode("arcs").alias("byte", "n"))
        gram = F.shiftleft("context", 8).bitwiseOR(F.col("byte"))
        kept = states.select((F.col("length") + 1).alias("order"), gram.alias("gram"), "n", "total").toArrow()
        self.grams = np.stack([c.to_numpy().astype(np.int64) for c in kept.columns], 1)


def _gram_gains(grams: DataFrame, model: LanguageModel, automaton: BackoffAutomaton) -> DataFrame:
    """(gram, gain): what the contexts outside the automaton add to the log10 probability of each gram's last byte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traversal = None
        for batch in batches:
            traversal = traversal or Traversal(automaton)
            lengths, logs = traversal.look_up(batch.column("gram").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("gram"), pa.array(lengths), pa.array(logs.astype(np.float64))], ["gram", "known", "log"])

    masks = F.array(*[F.lit((1 << (8 * k)) - 1) for k in range(ORDER)])
    longer = grams.distinct().mapInArrow(run, "gram bigint, known int, log double").select(
        "gram", "log", F.explode(F.sequence(F.col("known") + 1, F.lit(ORDER - 1))).alias("length"))
    longer = longer.withColumn("context", F.shiftright("gram", 8).bitwiseAND(F.get(masks, F.col("length"))))
    n = F.try_element_at("arcs", F.col("gram").bitwiseAND(F.lit(255)).cast("int"))
    level = F.struct("length", (F.coalesce(n - DISCOUNT, F.lit(0.0)) / F.col("total")).alias("own"),
                     (DISCOUNT * F.size("arcs") / F.col("total")).alias("left"))
    levels = longer.join(model.contexts, ["length", "context"]).groupBy("gram", "log").agg(
        F.sort_array(F.collect_list(level)).alias("levels"))
    chance = F.aggregate("levels", F.pow(F.lit(10.0), F.col("log")), lambda p, x: x["own"] + x["left"] * p)
    return levels.select("gram", (F.log10(chance) - F.col("log")).alias("gain"))


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with n_tokens, n_known, base_score and score.

    n_tokens counts words and one end; n_known those that training had. base_score is the word
    model's log10 probability, score the n-gram model's. Columns of ``docs`` with these names are replaced.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-scores")
    frequent = model.words.where(F.col("n") >= max(2, FREQUENT_SHARE * model.tokens)).toPandas().sort_values("key")
    keys, counts, automaton = frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), BackoffAutomaton(model.grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traversal, hasher = Traversal(automaton), WordHasher()
        logs = np.append(np.log10(counts + 1.0), 0.0)
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                texts = [t.lower() for t in raw_values(part.column("text"))]
                hashes, ends = hasher(texts)
                words = hashes.view(np.int64)
                place = np.searchsorted(keys, words)
                known = np.append(keys, 0)[place] == words if len(keys) else np.zeros(len(words), bool)
                known &= place < len(keys)
                gained = np.concatenate([[0.0], np.cumsum(np.where(known, logs[place], 0.0))])
                seen = np.concatenate([[0], np.cumsum(known)])
                starts = np.concatenate([[0], ends[:-1]])
                rare = words[~known]
                offsets = np.concatenate([[0], ends - seen[ends]]).astype(np.int32)
                scores, grams, gram_ends = traversal.score(texts)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), pa.array(ends - starts), pa.array(seen[ends] - seen[starts]),
                    pa.array(gained[ends] - gained[starts]), pa.array(scores),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, gram_ends).astype(np.int32)), pa.array(grams)),
                ], ["row", "words", "known", "gained", "score", "rare", "grams"])

    own = {"n_tokens", "n_known", "base_score", "score", text}
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in own]).alias("row"), F.col(text).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, words bigint, known bigint, gained double, score double, rare array<bigint>, grams array<bigint>"
    rows.mapInArrow(run, schema).withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    rare = scored.select("at", F.explode("rare").alias("key")).join(model.words, "key").groupBy("at").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_gained"))
    grams = scored.select("at", F.explode("grams").alias("gram"))
    gains = grams.join(_gram_gains(grams.select("gram"), model, automaton), "gram").groupBy("at").agg(F.sum("gain").alias("gain"))
    ends = F.lit(int(model.texts > 0))

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    n_tokens = F.col("words") + 1
    return scored.join(rare, "at", "left").join(gains, "at", "left").select(
        "row.*", n_tokens.alias("n_tokens"), (F.col("known") + or_zero("rare_known") + ends).cast("bigint").alias("n_known"),
        (F.col("gained") + or_zero("rare_gained") + math.log10(model.texts + 1)
         - n_tokens * math.log10(model.tokens + model.vocabulary + 1)).alias("base_score"),
        (F.col("score") + or_zero("gain")).alias("score"),
    )
