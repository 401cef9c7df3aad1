"""Array work on blocks of texts: words, and hashes of runs of bytes or words.

Tasks receive texts in Arrow batches. A batch's texts lie one after another in a single
byte buffer, so a block of them is cut into words and hashed by a few array operations,
whatever the number of texts. Hashes are polynomial prefix sums modulo 2**64: the hash of
any run is a difference of two sums, and equal runs have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Small enough for a block's arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 5
_U64 = (1 << 64) - 1

#: Bytes that separate words: space, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Upper-case ASCII letters to lower case, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Block:
    """Texts ``first`` to ``first + len(offsets) - 2`` of a batch: text ``i`` of the block is
    ``data[offsets[i]:offsets[i + 1]]`` (a null text has no bytes)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a longer text is a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    size = 1 << max(21, int(n).bit_length())
    up, down = _powers(size)
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


#: A fixed random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Hash sums of the first 0, 1, ... ``len(values)`` values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``starts[i]`` to ``ends[i]`` (exclusive) of the summed values."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_bounds(block: Block, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the block's bytes, and the word count before each text
    (one more entry than texts). No word spans two texts."""
    inside = ~spaces[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, block.offsets)


def word_hashes(block: Block, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash for each word, lower-cased first (A-Z only) if asked."""
    data = LOWER[block.data] if lower else block.data
    return run_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)


def shingles(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``k`` words, in order, and the number of runs before each
    text. A text of fewer words, but not none, is one run."""
    n = np.diff(counts)
    runs = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    before = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(n)), runs)
    starts = counts[text] + np.arange(before[-1]) - before[text]
    return run_hashes(prefix_sums(words), starts, np.minimum(starts + k, counts[text + 1])), before


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``values[i:i + width]`` for every ``i`` with a whole window."""
    best, span = values, 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[step:], best[:-step])
        span += step
    return best
