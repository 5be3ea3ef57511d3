"""Token-id files in canonical, length-limited Huffman coding.

Ids are coded by how often the whole corpus uses them. A file is a table of blocks, each holding whole
documents in ascending key order and readable by itself. Every ``CHECKPOINT`` ids a block notes its bit
offset, so a reader decodes all stretches of a block side by side, one table lookup per id.

Layout of a folder: ``codebook`` (id, length of its code) and ``blocks`` (file number, ids before the
block in that file, keys and id counts of its documents, bit offsets, coded ids).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from quarry.llm.batches import binary_array, binary_parts, map_column, raw_values, slices
from quarry.llm.bpe import read_definition, shared_encoder
from quarry.session import run_folder

BLOCK_IDS = 1 << 18
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with these counts (package-merge)."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    row, single, singles = weights, np.ones(len(weights), bool), []
    for _ in range(limit):
        singles.append(single)
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
        place = np.argsort(merged, kind="stable")
        row, single = merged[place], place < len(weights)
    lengths, taken = np.zeros(len(weights), np.int64), 2 * len(weights) - 2
    for single in reversed(singles):
        own = int(single[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    result = np.empty_like(lengths)
    result[order] = lengths
    return result


class Codebook:
    """Canonical codes from code lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, sizes = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.bits = int(sizes.max(initial=1))
        room = np.left_shift(1, self.bits - sizes)
        codes = (np.cumsum(room) - room) >> (self.bits - sizes)
        top = int(self.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code[self.ids], self.length[self.ids] = codes, sizes
        self.symbol = np.zeros(1 << self.bits, np.uint32)
        self.size = np.ones(1 << self.bits, np.int64)
        self.symbol[: room.sum()], self.size[: room.sum()] = np.repeat(self.ids, room), np.repeat(sizes, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids, and the bit offset of every ``CHECKPOINT``-th one."""
        sizes = self.length[ids]
        at = np.cumsum(sizes) - sizes
        word = at >> 5
        value = self.code[ids] << (64 - sizes - (at & 31)).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        joined, word = np.bitwise_or.reduceat(value, first), word[first]
        out = np.zeros(word[-1] + 2, np.uint32)
        out[word] |= (joined >> np.uint64(32)).astype(np.uint32)
        out[word + 1] |= joined.astype(np.uint32)
        return out.astype(">u4").tobytes(), at[::CHECKPOINT]

    def decode(self, coded: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        words = np.concatenate([np.frombuffer(coded, ">u4"), [0, 0]]).astype(np.uint64)
        at, out = offsets.astype(np.int64), np.empty((min(CHECKPOINT, n), len(offsets)), np.uint32)
        for step in range(len(out)):
            word = np.minimum(at >> 5, len(words) - 2)  # the last stretch may be shorter
            window = (words[word] << np.uint64(32)) | words[word + 1]
            entry = (window << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.bits)
            out[step] = self.symbol[entry]
            at += self.size[entry]
        return out.T.ravel()[:n] if len(out) == CHECKPOINT else out[:, 0]


def _count_ids(width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                found = np.bincount(np.frombuffer(b"".join(raw_values(part.column("ids"))), width))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode column ``text``, end each document with ``end_id``, and write it all to ``folder``.

    A null or empty text is just its end id. Documents without a key come first; rows that share a
    key are separate documents, ordered by their ids. Other columns are not written.
    """
    spark, definition = docs.sparkSession, read_definition(tokenizer_file)
    encoder = shared_encoder(definition)
    width = "<u2" if max(end_id, *encoder.tokenizer.get_vocab(True).values()) < 1 << 16 else "<u4"

    def make():
        encode = shared_encoder(definition).encode_array

        def ended(texts: pa.Array) -> pa.Array:
            ids, edges = binary_parts(encode(texts))
            ends = edges // 4
            closed = np.insert(ids.view("<u4").astype(width), ends[1:], end_id)
            return binary_array(closed, (ends + np.arange(len(ends))) * closed.itemsize)

        return ended

    staged = run_folder(spark, "token-ids")  # texts are encoded once; counting and writing both need the ids
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    map_column(rows, "text", StructField("ids", BinaryType()), make).drop("text").write.option("compression", "zstd").parquet(staged)
    ids = spark.read.parquet(staged)
    counts = ids.select("ids").mapInArrow(_count_ids(width), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    used, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n, max(16, int(len(n)).bit_length()))
    spark.createDataFrame(
        [(int(i), int(s)) for i, s in zip(used, lengths)], "id bigint, length int"
    ).coalesce(1).write.parquet(f"{folder}/codebook")
    arrow_key = rows.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, file, before = Codebook(used, lengths), TaskContext.get().partitionId(), 0
        keys, packed, size = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal keys, packed, size, before
            joined = np.frombuffer(b"".join(packed), width)
            coded, offsets = book.encode(joined)
            row = {"file": file, "before": before, "keys": keys, "counts": [len(p) // joined.itemsize for p in packed],
                   "offsets": offsets.tolist(), "coded": coded}
            keys, packed, size, before = [], [], 0, before + len(joined)
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = pa.schema([("file", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(batch.schema.field("key").type)),
                                ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("coded", pa.binary())])
            for k, value in zip(batch.column("key").to_pylist(), raw_values(batch.column("ids"))):
                keys.append(k)
                packed.append(value)
                size += len(value)
                if size >= BLOCK_IDS * np.dtype(width).itemsize:
                    yield block()
        if keys:
            yield block()

    ids.repartitionByRange("key").sortWithinPartitions("key", "ids").mapInArrow(
        pack, f"file int, before bigint, keys array<{arrow_key}>, counts array<bigint>, offsets array<bigint>, coded binary"
    ).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents of the files: ``key``, start (ids of all documents before it) and token_ids.

    token_ids holds the ids, the end id included, as little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    ids, lengths = book["id"].to_numpy(np.int64), book["length"].to_numpy(np.int64)
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("file", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    files = sizes.groupBy("file").agg(F.sum("n").alias("n"))  # one row per file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                counts = np.array(row["counts"].as_py())
                found = book.decode(row["coded"].as_py(), np.array(row["offsets"].as_py()), int(counts.sum())).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                start = ends - counts
                yield pa.RecordBatch.from_arrays([
                    row["keys"].values, pa.array(start + row["earlier"].as_py() + row["before"].as_py()),
                    pa.array([found[4 * a : 4 * b] for a, b in zip(start.tolist(), ends.tolist())], pa.binary()),
                ], [key, "start", "token_ids"])

    return blocks.join(files, "file").mapInArrow(unpack, f"`{key}` {key_type}, start bigint, token_ids binary")
