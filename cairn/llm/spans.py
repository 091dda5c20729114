"""Vectorised work on the UTF-8 bytes of a whole Arrow batch of texts.

Texts stay in Arrow's buffers: words are found, hashed and looked up with NumPy
for a batch at once, and only words not met before become Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time, so that working memory does not follow the batch size.
SEGMENT = 1 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each text in them; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit of the result depends on all of them."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes other than ``gaps`` within one text.

    By default gaps are space, tab, line feed, vertical tab, form feed and carriage return."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ink = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], ink[:-1]))
    after = np.concatenate((ink[1:], [False]))
    return np.flatnonzero(ink & (~before | edge[:-1])), np.flatnonzero(ink & (~after | edge[1:])) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    global _powers
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SEGMENT, side="right")))
        s, e = starts[first:last], ends[first:last]
        size = e - s
        if size.max() >= len(_powers):
            _powers = np.concatenate(([np.uint64(1)], np.full(max(64, 2 * int(size.max())), _STEP)))
            _powers = np.multiply.accumulate(_powers)
        begin = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(begin, size)
        out[first:last] = np.add.reduceat(_BYTE[data[np.repeat(s, size) + place]] * _powers[place], begin)
        out[first:last] ^= size.astype(np.uint64)
        first = last
    return mix(out)


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and how many each text has.

    ``words`` holds the word hashes of all texts in order, ``counts`` the number of words
    of each text.  A text with fewer words has one window of all its words, or none if empty.
    """
    ends = np.cumsum(counts)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    start = np.repeat(ends - counts, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    out = np.repeat(np.minimum(counts, width).astype(np.uint64), windows) * _STEP
    limit = np.repeat(ends, windows)
    for k in range(width):
        at = start + k
        inside = at < limit
        part = words[np.minimum(at, len(words) - 1)] if len(words) else words
        out += np.where(inside, part, np.uint64(0)) * _BYTE[k]
    return mix(out), windows


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of every range, one range after the other."""
    begin = np.cumsum(sizes) - sizes
    return np.repeat(starts - begin, sizes) + np.arange(int(sizes.sum()))


_held: dict[tuple, object] = {}


def held(make: Callable, *names):
    """``make(*names)``, kept in this Python process for its later tasks until another one is asked for.

    Workers outlive a stage, so tokenizers and word memories of earlier steps would add up.
    """
    if (make, names) not in _held:
        _held.clear()
        _held[make, names] = make(*names)
    return _held[make, names]


def release() -> None:
    """Drop what :func:`held` keeps for earlier steps; for steps that need much memory and no tokenizer."""
    _held.clear()


class SpanMemory:
    """Remembers a short list of numbers for every distinct span, such as a word's token ids.

    ``compute`` gets the bytes of the spans not met before and returns one list for each.
    Once it holds ``limit`` bytes the memory starts afresh, which costs time but changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], dtype, limit: int = 24 << 20) -> None:
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.sizes, self.values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the numbers of each span begin in ``values``, and how many they are."""
        found, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if 32 * len(self.keys) + self.values.nbytes > self.limit:
            self.forget()
        at = np.searchsorted(self.keys, found)
        known = np.zeros(len(found), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == found[inside]
        if not known.all():
            new = first[~known]
            lists = self.compute([data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.concatenate([np.asarray(x, self.dtype) for x in lists]) if len(lists) < 64 else \
                np.fromiter((v for x in lists for v in x), self.dtype, int(sizes.sum()))
            slots = len(self.starts) + np.arange(len(new))
            self.starts = np.concatenate((self.starts, len(self.values) + np.cumsum(sizes) - sizes))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.values = np.concatenate((self.values, flat))
            self.keys = np.insert(self.keys, at[~known], found[~known])
            self.slots = np.insert(self.slots, at[~known], slots)
            at = np.searchsorted(self.keys, found)
        slot = self.slots[at][back.reshape(-1)]
        return self.starts[slot], self.sizes[slot]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 * SEGMENT) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a piece hold about ``size`` bytes, one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(first, last - first)
            first = last
