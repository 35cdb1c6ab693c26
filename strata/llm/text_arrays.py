"""Text columns of Arrow batches as numpy byte arrays, with fast hashes.

Tasks work on slices of bounded size, so memory does not depend on the number
of rows Spark puts into a batch. Hashes are polynomials over random byte values
modulo 2**64; the same bytes give the same hash in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C13
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row ranges of about ``limit`` text bytes: (rows, bytes, where each text starts and the last ends). Null is empty."""
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        last = min(last, first + 4096, len(texts))
        yield batch.slice(first, last - first), data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that any of their bits can be used as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``starts`` to ``ends``, equal for equal bytes."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every byte string of the given length, by start."""
    return mix((sums[length:] - sums[:-length]) * _power(_INVERSE, len(sums) - length))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, A-Z taken as a-z, and the index of each text's first word (and of the end)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    last[edges] = inside[edges]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return range_hashes(prefix_hashes(_LOWER[data]), begins, ends), np.searchsorted(begins, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``width`` words; with fewer words, one of them all; without words, none."""
    words, at = word_hashes(data, starts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(_MULTIPLIER) + words[k : k + len(rolled)]
    rolled = mix(rolled)
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - begin >= width:
            found = np.sort(rolled[begin : end - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > begin:
            whole = 0
            for word in words[begin:end].tolist():
                whole = (whole * _MULTIPLIER + word + end - begin) % 2**64
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.empty(0, np.uint64)
