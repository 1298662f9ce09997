"""Words and word shingles of whole text columns, hashed in bulk.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z.
Texts are read straight from Arrow's buffers, so no Python object is made per
word. Work is cut at white space into pieces of bounded size; memory beyond the
text itself is about one 8-byte hash per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_PIECE_BYTES = 1 << 20
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_RANDOM = np.random.default_rng(20240501)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_FACTORS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_values() -> np.ndarray:
    values = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


_BYTE_VALUES = _byte_values()
_IS_SPACE = _BYTE_VALUES == 0


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches with about ``limit`` bytes of text each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = _offsets(batch.column(column))[1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return raw - raw[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts behind each other (null: empty), and where each text begins, with the end."""
    texts = texts.fill_null("")
    if not len(texts) or _offsets(texts)[-1] == 0:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = _offsets(texts)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = int(np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset])
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first : first + int(bounds[-1])], bounds


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    data, bounds = text_bytes(texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = _cut(data, at)
        piece = data[at:stop]
        solid = ~_IS_SPACE[piece]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = bounds[(bounds >= at) & (bounds < stop)] - at
        begins[edges] = solid[edges]
        where = np.flatnonzero(begins)
        if len(where):
            value = _BYTE_VALUES[piece] * _powers(_BASE, len(piece))
            hashes.append(mix(np.add.reduceat(value, where) * _powers(_INVERSE, len(piece))[where]))
            starts.append(where + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def _cut(data: np.ndarray, at: int) -> int:
    """The end of the piece that begins at ``at``: behind white space, so that no word is split."""
    stop = at + _PIECE_BYTES
    while stop < len(data):
        spaces = np.flatnonzero(_IS_SPACE[data[stop : stop + _PIECE_BYTES]])
        if len(spaces):
            return stop + int(spaces[0]) + 1
        stop += _PIECE_BYTES
    return len(data)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles, repeats included, and where each text's shingles begin.

    A text of one to four words has one shingle, its whole sequence; a text
    without words has none.
    """
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    n = len(words)
    total = padded[:n] * _SHINGLE_FACTORS[0]
    for k in range(1, SHINGLE_WORDS):
        total += padded[k : k + n] * _SHINGLE_FACTORS[k]
    counts = np.diff(bounds)
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[bounds[row] : bounds[row + 1]]
        total[bounds[row]] = (own * _SHINGLE_FACTORS[: len(own)]).sum(dtype=np.uint64)
    kept = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(kept)])
    position = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], kept)
    return mix(total[position]), ends
