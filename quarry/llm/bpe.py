"""Byte-pair encoding by forced boundaries, and decoding.

A merge can only join bytes that stand next to each other inside some vocabulary token. Where a
text has two neighbouring bytes that no token contains, every encoding has a boundary, so the text
is cut there, the fragments are encoded independently, and their ids are concatenated. Natural
text repeats its fragments (words, punctuation), so a Python worker encodes a fragment once and looks up
its ids from then on, in later tasks too. Long fragments hardly repeat and aren't remembered.

A tokenizer also splits a text by a pattern before merging. A cut is therefore made only where
that pattern has a boundary too: between ASCII letters, digits and punctuation, and before a space.
Texts, fragments and ids stay in Arrow arrays throughout; only new fragments become Python values.
Token ids travel packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField
from tokenizers import Tokenizer

from quarry.llm.batches import binary_array, binary_parts, map_column

#: Bytes of words and fragments that a worker remembers; beyond it the memory starts afresh.
CACHE_BYTES = 64 << 20
#: What an entry takes besides the bytes of the fragment and its ids: where both begin.
ENTRY_BYTES = 16
PART_ENTRIES = 1 << 17
#: Longer fragments are forgotten at once.
LONGEST_KEPT = 64

#: New fragments that the tokenizer gets in one call, as it needs much memory for each.
AT_ONCE = 4096

#: White space beyond ASCII in UTF-8, two or three bytes as one number.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in range(128, 1 << 16) if chr(c).isspace()])


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def forced_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """``cuts[a, b]``: a text is certainly cut between bytes a and b."""
    alphabet, joined = byte_alphabet(), np.zeros((256, 256), bool)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    for token in tokenizer.get_vocab(with_added_tokens=True):
        own = token in special or any(c not in alphabet for c in token)
        raw = token.encode() if own else bytes(alphabet[c] for c in token.removesuffix("</w>"))
        joined[list(raw[:-1]), list(raw[1:])] = True
    kind = np.zeros(256, np.int8)
    for b in range(33, 127):
        kind[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
    after = kind.copy()
    after[ord(" ")] = 4
    cuts = ~joined & (kind[:, None] > 0) & (after[None, :] > 0) & (kind[:, None] != after[None, :])
    cuts[ord("'")] = False  # an apostrophe may open a contraction such as 's
    return cuts


def word_cuts(data: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where a space opens a word: something other than white space follows it in the same text."""
    at = np.flatnonzero(data == ord(" "))
    at = at[~edge[at + 1]]
    near = np.append(data, np.zeros(3, np.uint8))
    spaces = near[at + 1] <= 32
    wide = np.flatnonzero(near[at + 1] >= 0xC2)
    one, two, three = (near[at[wide] + k].astype(np.int64) for k in (1, 2, 3))
    spaces[wide] = np.isin(np.where(one < 0xE0, one << 8 | two, one << 16 | two << 8 | three), WIDE_SPACES)
    return at[~spaces]


class Memory:
    """Token ids of byte strings seen before, in parts of about ``PART_ENTRIES``.

    A lookup indexes one part after the other, so that it needs little memory besides.
    """

    def __init__(self):
        self.parts: list[tuple[pa.Array, pa.Array]] = []  # byte strings and their ids

    def items(self) -> Iterator[tuple[bytes, bytes]]:
        return (item for keys, ids in self.parts for item in zip(keys.to_pylist(), ids.to_pylist()))

    def held(self) -> int:
        return sum(ENTRY_BYTES * len(keys) + sum(len(binary_parts(a)[0]) for a in (keys, ids)) for keys, ids in self.parts)

    def _remember(self, keys: pa.Array, ids: pa.Array) -> None:
        if self.parts and len(self.parts[-1][0]) < PART_ENTRIES:
            last_keys, last_ids = self.parts.pop()
            keys, ids = pa.concat_arrays([last_keys, keys]), pa.concat_arrays([last_ids, ids])
        self.parts.append((keys, ids))

    def look_up(self, values: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Ids of each value; ``encode`` gets those that are new, each once."""
        coded = values.dictionary_encode()
        found = pa.nulls(len(coded.dictionary), pa.large_binary())
        for keys, ids in self.parts:
            found = pc.coalesce(found, ids.take(pc.index_in(coded.dictionary, value_set=keys)))
        new = coded.dictionary.filter(found.is_null())
        if len(new):
            encoded = encode(new)
            found = pc.replace_with_mask(found, found.is_null(), encoded)
            short = pc.less_equal(pc.binary_length(new), LONGEST_KEPT)
            self._remember(new.filter(short), encoded.filter(short))
        return found.take(coded.indices)


class FragmentEncoder:
    """Encodes texts fragment by fragment; results equal those of encoding each text whole."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # each fragment comes once
        self.cuts = forced_cuts(self.tokenizer)
        self.fragments, self.spaced = Memory(), Memory()  # ``spaced``: whole words with the space before them

    @property
    def held(self) -> int:
        return self.fragments.held() + self.spaced.held()

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        done = []
        for start in range(0, len(fragments), AT_ONCE):
            some = [f.decode("utf-8", "replace") for f in fragments.slice(start, AT_ONCE).to_pylist()]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            owner = np.array(found.word_ids, np.int64)
            done.append(binary_array(np.array(found.ids, "<u4"), 4 * np.searchsorted(owner, np.arange(len(some) + 1))))
        return pa.concat_arrays(done)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return self._encode_parts(
            words, lambda data, _: np.flatnonzero(self.cuts[data[:-1], data[1:]]) + 1, self.fragments, self._encode_new)

    def _encode_parts(self, texts: pa.Array, cuts: Callable, memory: Memory, encode: Callable) -> pa.Array:
        """Ids of each text, from those of its parts between ``cuts``."""
        data, edges = binary_parts(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[edges] = True
        begins[cuts(data, begins)] = True
        bounds = np.flatnonzero(begins)
        ids, ends = binary_parts(memory.look_up(binary_array(data, bounds), encode))
        return binary_array(ids, ends[np.searchsorted(bounds, edges)])

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Packed token ids of each text; null counts as empty."""
        if self.held > CACHE_BYTES:
            self.fragments, self.spaced = Memory(), Memory()
        return self._encode_parts(texts, word_cuts, self.spaced, self._encode_words)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed token ids of each UTF-8 text."""
        return self.encode_array(pa.array(texts, pa.large_binary())).to_pylist()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> FragmentEncoder:
    """This process's encoder, which keeps what it has learned between tasks."""
    return FragmentEncoder(definition)


class TokenDecoder:
    """Text of packed token ids, special tokens included."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        names = [tokenizer.id_to_token(i) or "" for i in range(size)]
        self.tokenizer = tokenizer if tokenizer.decoder is not None else None  # else names are enough
        self.names = pa.array([*names, *(" " + n for n in names)], pa.large_string()).cast(pa.large_binary())

    def decode_array(self, packed: pa.Array) -> pa.Array:
        """Text of each value; null and empty ones give an empty text."""
        data, edges = binary_parts(packed)
        ids, edges = data.view("<u4"), edges // 4
        if self.tokenizer is None:  # such tokens are joined by spaces
            later = np.full(len(ids), len(self.names) // 2)
            later[edges[:-1][np.diff(edges) > 0]] = 0
            text, ends = binary_parts(self.names.take(pa.array(ids + later)))
            return binary_array(text, ends[edges])
        return pa.array([self.tokenizer.decode(ids[i:j].tolist(), skip_special_tokens=False) for i, j in zip(edges, edges[1:])], pa.string())


@lru_cache(maxsize=1)
def shared_decoder(definition: str) -> TokenDecoder:
    """This process's decoder."""
    return TokenDecoder(definition)


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer's JSON definition (a few megabytes), shipped to tasks with the job."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of column ``text`` in the binary column ``output``.

    A null or empty text has no ids (an empty value). All other columns pass through; a column
    already named ``output`` is replaced. Rows are encoded one by one, so repeats stay.
    """
    definition = read_definition(tokenizer_file)
    return map_column(docs, text, StructField(output, BinaryType()), lambda: shared_encoder(definition).encode_array)


def decode_tokens(df: DataFrame, tokenizer_file: str, tokens: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``df`` with the text of the packed ids in ``tokens``; null or empty ids give an empty text."""
    definition = read_definition(tokenizer_file)
    return map_column(df, tokens, StructField(output, StringType()), lambda: shared_decoder(definition).decode_array)


def token_count(packed: Column) -> Column:
    """Number of ids in a packed value."""
    return (F.octet_length(packed) / 4).cast("bigint")
