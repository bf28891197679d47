"""Whole-batch word splitting and hashing with numpy, used inside Arrow tasks.

Texts of one chunk lie one after another in a single byte buffer.  A word is a
maximal run of word bytes; its hash is a polynomial over its bytes, taken as a
difference of running sums, so no Python loop touches a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xC2B2AE3D27D4EB4F | 1


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# Words of plain text end at ASCII white space; words of normalised text are runs
# of ASCII letters and digits and of anything beyond ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)]))
                for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_STEP)


def _sums(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers, out=out[1:])
    return out


@dataclass
class Words:
    """Words of a chunk: byte ranges in ``data``, hashes, and each document's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    first: np.ndarray  # document i has words first[i] .. first[i + 1] - 1
    text_bounds: np.ndarray  # and bytes text_bounds[i] .. text_bounds[i + 1] - 2, then a newline

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part's texts have at most ``max_bytes`` (or it is one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(size, dtype=np.int64), 0
        while at < batch.num_rows:
            base = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, base + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each text followed by a newline, and where each begins (plus the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def unit_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``start .. end - 1``."""
    up, down = _byte_powers.get(len(data) + 1)
    sums = _sums(BYTE_VALUES[data], up[:-1])
    return _mix((sums[end] - sums[start]) * down[start])


def split(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Split texts into words and hash each word."""
    data, offsets = text_buffer(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[0::2], edges[1::2]
    return Words(data, start, end, unit_hashes(data, start, end), np.searchsorted(start, offsets), offsets)


def sequence_hashes(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each run of values ``first[i] .. first[i + 1] - 1``."""
    up, down = _word_powers.get(len(value) + 1)
    sums = _sums(value, up[:-1])
    return _mix((sums[first[1:]] - sums[first[:-1]]) * down[first[:-1]])


def window_hashes(value: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive values."""
    n = len(value) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _word_powers.get(len(value) + 1)
    sums = _sums(value, up[:-1])
    return _mix((sums[width:] - sums[:n]) * down[:n])


def sliding_min(value: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` values, from running minima of blocks."""
    n = len(value) - width + 1
    if n <= 0:
        return value[:0]
    blocks = -(-len(value) // width)
    padded = np.full(blocks * width, np.iinfo(value.dtype).max, dtype=value.dtype)
    padded[:len(value)] = value
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def covered(start: np.ndarray, length, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run ``start .. start + length - 1``."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, np.minimum(start + length, n), -1)
    return np.cumsum(steps[:-1]) > 0
