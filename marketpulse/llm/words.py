"""Word and shingle hashes of whole Arrow batches, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, U64))


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
FOLDED = BYTE.copy()
FOLDED[ord("A"):ord("Z") + 1] = BYTE[ord("a"):ord("z") + 1]
PLACE = _powers(0x9E3779B97F4A7C15, 1 << 16)


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry than texts).

    Words are runs of bytes other than white space; ``fold_case`` reads A-Z as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, U64), bounds
    letters = data[inside]
    at = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    sums = np.add.reduceat((FOLDED if fold_case else BYTE)[letters] * PLACE[place & 0xFFFF], at)
    return mix(sums + lengths.astype(U64)), bounds


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; fewer words make one run, none make none."""
    if not len(words):
        return words
    k = min(k, len(words))
    total = np.zeros(len(words) - k + 1, U64)
    for i in range(k):
        total += words[i:len(words) - k + 1 + i] * PLACE[i]
    return mix(total + U64(k))


def slices(batches: Iterator[pa.RecordBatch], *text_columns: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``SLICE_BYTES`` of text in these columns, or one row of more."""
    for batch in batches:
        lengths = (pc.binary_length(batch.column(c)).fill_null(0) for c in text_columns)
        sizes = np.cumsum(sum(np.asarray(n, np.int64) for n in lengths))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop
