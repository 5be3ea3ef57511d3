"""Splitting many texts into numbered words at once, on their bytes."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(codes: Iterable[int]) -> np.ndarray:
    """A table telling for every byte whether it is one of ``codes``."""
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


class Words(NamedTuple):
    """The words of some texts in order, A-Z in lower case."""

    ids: np.ndarray  #: number of each word in ``distinct``
    distinct: pa.Array  #: every different word once, as bytes
    row: np.ndarray  #: the text that each word stands in
    joined: np.ndarray  #: whether the next word follows with no break in between


def split_words(texts: pa.Array, between: np.ndarray, breaks: np.ndarray) -> Words:
    """Words are the longest runs of bytes outside ``between``; a null text has none.

    ``breaks`` is the part of ``between`` that ends a phrase, as the end of a text does.
    """
    raw = pc.fill_null(texts, "").cast(pa.large_binary())
    edges = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    inside = ~between[data]
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    row = np.searchsorted(edges, starts, "right") - 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    coded = words.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(breaks[data]), starts)  # by the breaks before it
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    return Words(coded.indices.to_numpy(), coded.dictionary, row, joined)
