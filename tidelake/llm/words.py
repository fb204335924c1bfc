"""Words of whole texts as NumPy arrays, for operators that compare word sequences.

A word is a maximal run of bytes other than ASCII white space (space and the
bytes 9 to 13). A batch of texts is split and hashed in a handful of vectorised
passes over its bytes, so no Python object is made per word. Hashes have 64 bits
and depend only on the word's bytes, not on the text, the task or the process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

BATCH_BYTES = 1 << 22   # bytes of text that are worked on together

_PIECE = 1 << 16  # bytes hashed at a time; the working arrays stay in the CPU cache
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(WHITE_SPACE)] = False
_VALUES = np.random.Generator(np.random.PCG64(20250301)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _powers_up_to(base: int, count: int) -> np.ndarray:
    size = 1 << max(12, int(count - 1).bit_length())
    return _powers(base, size)[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text starts (one more entry
    marks the end). A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows with about ``BATCH_BYTES`` of text at a time, however large the session's batches are.

    The working arrays of a task are many times as large as its texts. A longer text comes alone.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(batch):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + BATCH_BYTES, side="right")))
            yield batch.slice(low, high - low)
            low = high


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts; text d holds words offsets[d] to offsets[d + 1]."""

    data: np.ndarray     # the texts' bytes
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    hashes: np.ndarray   # 64-bit hash of each word
    offsets: np.ndarray  # first word of each text, and the end

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def of(self, text: int) -> slice:
        return slice(self.offsets[text], self.offsets[text + 1])


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   values: np.ndarray = _VALUES) -> np.ndarray:
    """Hash of the bytes of each segment; segments are in order and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _PIECE)), len(starts)))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        begin, end = starts[low], ends[high - 1]
        if begin == end:
            hashes[low:high] = 0
            continue
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(values[data[begin:end]] * _powers_up_to(_BASE, end - begin), out=sums[1:])
        at = np.minimum(starts[low:high] - begin, end - begin - 1)
        hashes[low:high] = (sums[ends[low:high] - begin] - sums[starts[low:high] - begin]) * _powers_up_to(
            _INVERSE, end - begin)[at]
    return mix(hashes)


def split_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = _IN_WORD) -> Words:
    """Split and hash the words of a batch of texts; ``lower`` hashes A-Z like a-z.

    ``in_word`` tells for each of the 256 bytes whether it belongs to words.
    """
    data, text_starts = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = in_word[data]
    inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
    joined = inside[1:] & inside[:-1]   # joined[i]: bytes i and i + 1 are in one word
    joined[inner - 1] = False
    first = inside.copy()
    first[1:] &= ~joined
    last = inside
    last[:-1] &= ~joined
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1

    hashes = segment_hashes(data, starts, ends, _LOWER_VALUES if lower else _VALUES)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_starts))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; entry i starts at word i."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if size <= 8:
        total = hashes[:count].copy()
        for k in range(1, size):
            total = total * np.uint64(_BASE) + hashes[k:k + count]
        return mix(total)
    out = np.empty(count, np.uint64)
    for low in range(0, count, _PIECE):
        high = min(count, low + _PIECE)
        part = hashes[low:high + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers_up_to(_BASE, len(part)), out=sums[1:])
        out[low:high] = (sums[size:] - sums[:high - low]) * _powers_up_to(_INVERSE, len(part))[:high - low]
    return mix(out)
