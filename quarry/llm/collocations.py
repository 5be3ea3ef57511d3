"""Phrases whose words stand together more often than their parts do apart.

Texts are split at ``BREAKS`` into pieces, and those at spaces and tabs into words, A-Z in lower case.
Everything is counted per language. Frequent phrases are found by partitioning (SON):

* The table's partitions are dealt to ``SHARDS`` shards. A phrase that occurs ``min_count`` times must
  occur ``min_count / SHARDS`` times in one of them, so each shard is mined for all phrases that reach
  this lower support. Only hashes travel, which may let a rare phrase pass but never loses one.
* The union of what the shards found is a table of bits of fixed size, the same for any corpus.
* A second pass over the texts counts every occurrence of these candidates, now as strings.

A null text is empty and a null language is ``und``. Repeated documents count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.llm.word_split import Words, byte_set, split_words
from quarry.llm.words import WordHasher, mix
from quarry.operators.ranking import top_k_per_group
from quarry.session import run_folder

BREAKS = byte_set([*b".,;:!?", *range(0x0A, 0x0E)])
BETWEEN = BREAKS | byte_set(b" \t")

#: More shards mean a lower support in each, which lets more rare phrases pass.
SHARDS = 2
#: Hashes are dealt to this many tasks' worth of ranges; each range is held in memory by itself.
RANGE_BITS = 12
#: Hashed phrases are told apart by this many bits while mining, and by ``FILTER_BITS`` afterwards.
CODE_BITS = 44
FILTER_BITS = 28
#: Each language's phrases are ranked in so many parts before the best of them meet.
PARTS = 64
#: A pass splits this many bytes of text at once.
SLICE_BYTES = 8 << 20


def phrase_codes(words: Words, language: np.ndarray, hasher: WordHasher, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: where such phrases start among the words, and their hashes."""
    all_words = pa.LargeListArray.from_arrays([0, len(words.distinct)], words.distinct)
    hashes, _ = hasher([pc.binary_join(all_words, pa.scalar(b"\n", pa.large_binary()))[0].as_py()])
    single = hashes[words.ids]
    starts, codes = np.arange(len(single)), mix(single ^ language[words.row])
    yield starts, codes >> np.uint64(64 - CODE_BITS)
    for length in range(2, longest + 1):
        goes_on = words.joined[starts + length - 2]
        starts = starts[goes_on]
        codes = mix(codes[goes_on] * np.uint64(3) + single[starts + length - 1])
        yield starts, codes >> np.uint64(64 - CODE_BITS)


def _first_of_equals(codes: np.ndarray, most: int) -> np.ndarray:
    """Sorted codes with at most so many of each."""
    return codes[np.concatenate([np.ones(min(most, len(codes)), bool), codes[most:] != codes[:-most]])]


def locally_frequent(docs: DataFrame, support: int, longest: int) -> np.ndarray:
    """The candidates of all shards, as bits by the first ``FILTER_BITS`` of a phrase's hash."""
    low_bits = CODE_BITS - RANGE_BITS
    edges = np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(low_bits)
    section = 1 << (FILTER_BITS - RANGE_BITS)

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, shard = WordHasher(), TaskContext.get().partitionId() % SHARDS
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"), BETWEEN, BREAKS)
                language = part.column("language").to_numpy().view(np.uint64)
                codes = np.concatenate([codes for _, codes in phrase_codes(words, language, hasher, longest)])
                codes.sort()
                codes = _first_of_equals(codes, support)
                at = np.searchsorted(codes, edges)
                filled = np.flatnonzero(np.diff(at))
                offsets = (4 * np.append(at[filled], len(codes))).astype(np.int32)
                low = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(offsets), pa.py_buffer(codes.astype(np.uint32))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), shard), pa.int32()), low], ["range", "shard", "codes"])

    def mine_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, held in groupby(rows, itemgetter(0)):
            shards = [[] for _ in range(SHARDS)]
            for _, shard, codes in held:
                shards[shard].append(codes)
            found = np.zeros(section, bool)
            for parts in shards:
                codes = np.sort(np.frombuffer(b"".join(parts), np.uint32))
                frequent = codes[support - 1 :][codes[support - 1 :] == codes[: max(0, len(codes) - support + 1)]]
                found[frequent >> np.uint32(CODE_BITS - FILTER_BITS)] = True
            yield pa.RecordBatch.from_pydict({"range": pa.array([number], pa.int32()), "bits": [np.packbits(found).tobytes()]})

    text = docs.select("text", F.xxhash64("lang").alias("language"))
    hashed = text.mapInArrow(hash_phrases, "range int, shard int, codes binary")
    ranges = hashed.repartition("range").sortWithinPartitions("range").mapInArrow(mine_ranges, "range int, bits binary").toArrow()
    bits = np.zeros((1 << RANGE_BITS, section // 8), np.uint8)
    for number, row in zip(ranges["range"].to_pylist(), ranges["bits"].to_pylist()):
        bits[number] = np.frombuffer(row, np.uint8)
    return bits.ravel()


def count_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """(lang, phrase, n_words, n) of all phrases that occur ``min_count`` times, and of each language's
    words together under the phrase ''."""
    candidates = docs.sparkSession.sparkContext.broadcast(locally_frequent(docs, -(-min_count // SHARDS), longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = WordHasher(), candidates.value
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"), BETWEEN, BREAKS)
                distinct = words.distinct.cast(pa.string())
                spoken = part.column("lang").dictionary_encode()
                lang = spoken.indices.to_numpy()[words.row]

                def rows(groups: pa.Table, phrase, length: int) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays([
                        spoken.dictionary.take(groups["lang"].combine_chunks()), phrase,
                        pa.array(np.full(len(groups), length), pa.int32()), groups["count_all"].combine_chunks(),
                    ], ["lang", "phrase", "n_words", "n"])

                totals = pa.table({"lang": lang}).group_by("lang", use_threads=False).aggregate([([], "count_all")])
                yield rows(totals, pa.array([""] * len(totals), pa.string()), 0)
                language = part.column("language").to_numpy().view(np.uint64)
                for length, (starts, codes) in enumerate(phrase_codes(words, language, hasher, longest), 1):
                    place = codes >> np.uint64(CODE_BITS - FILTER_BITS)
                    starts = starts[((bits[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128) > 0]
                    names = [f"w{i}" for i in range(length)]
                    found = pa.table({"lang": lang[starts], **{name: words.ids[starts + i] for i, name in enumerate(names)}})
                    groups = found.group_by(["lang", *names], use_threads=False).aggregate([([], "count_all")])
                    parts = [distinct.take(groups[name].combine_chunks()) for name in names]
                    yield rows(groups, pc.binary_join_element_wise(*parts, " "), length)

    text = docs.select("text", "lang", F.xxhash64("lang").alias("language"))
    counted = text.mapInArrow(count, "lang string, phrase string, n_words int, n bigint")
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("n_words") == 0))


def score(a: Column, l: Column, r: Column) -> Column:
    """a * a / (l * r) in millionths, rounded down; exact where the products pass 64 bits."""
    def wide(value: Column) -> Column:
        return value.cast("decimal(38, 0)")

    return F.call_function("div", wide(F.lit(1_000_000)) * a * a, wide(l) * r)


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10, longest: int = 3,
                      top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of 2 to ``longest`` words.

    a, l and r count the phrase and its parts before and after the weakest cut, n all words of the
    language. score is a * a / (l * r) in millionths, rounded down, at the cut where it is lowest.
    Phrases of which a longer one makes up ``covered_percent`` of the occurrences are left out. Ties go
    to the more frequent phrase, then to the smaller one.
    """
    spark = docs.sparkSession
    written = run_folder(spark, "collocations")
    source = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    count_phrases(source, min_count, longest).write.parquet(written)
    counts = spark.read.parquet(written)

    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "n_words", "a", "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "n_words", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
                        _part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    parts = counts.where((F.col("n_words") > 0) & (F.col("n_words") < longest))
    priced = sides.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    weakest = priced.select("*", score(F.col("a"), F.col("l"), F.col("r")).alias("score")).groupBy("lang", "phrase", "n_words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda first: _part(first, size))))
    covers = phrases.where("n_words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    free = weakest.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so the best of each part of it are found first.
    parted = free.select("lang", "phrase", "a", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"))
    best = top_k_per_group(top_k_per_group(parted, top, ["lang", "part"], order), top, ["lang"], order)
    totals = counts.where("n_words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
