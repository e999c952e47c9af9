"""Word and shingle hashes of whole Arrow columns of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on the column's own buffers, so a
batch of documents costs a few array passes instead of a Python call a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SLICE_BYTES = 1 << 20


# One odd weight a byte value; white space weighs nothing where words are hashed.
_EVERY = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_EXACT = np.where(SPACE, np.uint64(0), _EVERY)
_LOWER = _EXACT.copy()
_LOWER[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def word_weights(lower: bool = False, signs: bool = True) -> np.ndarray:
    """Byte weights for ``hash_ranges`` that leave white space out, and also case
    or ASCII signs where asked."""
    weights = (_LOWER if lower else _EXACT).copy()
    if not signs:
        weights[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
    return weights


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def in_pieces(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that arrays made from them stay small."""
    for batch in batches:
        bounds = text_bytes(batch.column("text"))[1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """A hash of each stretch of bytes from one start to the next.

    ``values`` gives the weight of every byte; bytes of weight 0 at the end of
    a stretch leave its hash as it is. By default every byte counts.
    """
    values = _EVERY if values is None else values
    ends = np.append(starts[1:], len(data))
    hashes = np.empty(len(starts), dtype=np.uint64)
    powers = np.multiply.accumulate(np.full(256, _BASE))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _SLICE_BYTES)))
        lengths = ends[at:to] - starts[at:to]
        if lengths.max() > len(powers):
            powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
        local = starts[at:to] - starts[at]
        place = np.arange(ends[to - 1] - starts[at]) - np.repeat(local, lengths)
        hashes[at:to] = np.add.reduceat(values[data[starts[at]: ends[to - 1]]] * powers[place], local)
        at = to
    return mix(hashes)


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Position of the first byte of each word."""
    letter = ~SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[first] = letter[first]
    return np.flatnonzero(begins)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin and end.

    With ``lower``, the letters A to Z count as a to z. A text without words
    has an empty range.
    """
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds)
    return hash_ranges(data, starts, _LOWER if lower else _EXACT), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words inside one text, and each text's range of them."""
    counts = np.maximum(np.diff(bounds) - (size - 1), 0)
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    runs = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        runs = runs * _BASE + words[k: len(words) - size + 1 + k]
    return mix(runs[ragged(bounds[:-1], counts)]), np.concatenate([[0], np.cumsum(counts)])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + counts[i] - 1`` of every range, one after another."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(total) + shift


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every hash, equal for equal ones, and where each number first stands."""
    codes, values = pd.factorize(hashes)
    first = np.empty(len(values), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first
