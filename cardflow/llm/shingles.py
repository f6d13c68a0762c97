"""Hashes of five-word shingles, computed with numpy over whole Arrow batches of texts.

Words are maximal runs of anything but ASCII white space, with A-Z lower-cased. A text's
set holds its distinct five-word shingles; a text with fewer words has one shingle, its
whole word sequence; a text without words has none. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_SHINGLE = 5
BYTES_PER_SLICE = 1 << 23  # text whose shingles are compared at once
BYTES_PER_STEP = 1 << 19  # text hashed at once; a task needs some 50 times as much memory
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


class ShingleHasher:
    """Turns text buffers into shingle hashes; keeps its power tables between batches."""

    def __init__(self) -> None:
        self._grow(BYTES_PER_STEP + 1024)

    def _grow(self, count: int) -> None:
        self.up, self.down = _powers(BASE, count), _powers(pow(BASE, -1, 1 << 64), count)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the text, hash) for each word; ``offsets`` delimit the texts in ``data``."""
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        first = np.zeros(len(data) + 1, dtype=bool)
        first[offsets] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        start = np.flatnonzero(inside & (~before | first[:-1]))
        end = np.flatnonzero(inside & (~after | first[1:])) + 1
        hashes = np.empty(len(start), dtype=np.uint64)
        at = 0
        while at < len(start):
            low = start[at]
            to = max(at + 1, int(np.searchsorted(start, low + BYTES_PER_STEP)))
            part = data[low:end[to - 1]]
            if len(part) >= len(self.up):
                self._grow(len(part) + 1)
            values = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(values * self.up[:len(part)], out=sums[1:])
            s, e = start[at:to] - low, end[at:to] - low
            hashes[at:to] = scramble((sums[e] - sums[s]) * self.down[s] + (e - s).astype(np.uint64))
            at = to
        return np.searchsorted(offsets, start, side="right") - 1, hashes

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted distinct shingle hashes of each text."""
        data, offsets = text_buffer(texts)
        owner, words = self.words(data, offsets)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        size = WORDS_PER_SHINGLE
        joined = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i in range(size):
            joined = joined * STEP + words[i:len(joined) + i]
        joined = scramble(joined)
        found = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= size:
                found.append(np.unique(joined[low:high - size + 1]))
            elif high > low:
                whole = np.uint64(high - low)
                with np.errstate(over="ignore"):
                    for word in words[low:high]:
                        whole = whole * STEP + word
                found.append(scramble(np.array([whole], dtype=np.uint64)))
            else:
                found.append(np.zeros(0, dtype=np.uint64))
        return found


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = BYTES_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``limit`` bytes of text each, never less than one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to
