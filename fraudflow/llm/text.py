"""Many documents' texts at once as byte arrays: words, lines and 64-bit hashes in numpy.

Arrow hands a Python worker a batch of rows; these helpers cut it into chunks of about a megabyte and
work on each chunk's bytes with array operations, so the cost per document is small and the memory does
not depend on the batch size. A single text longer than a chunk is a chunk of its own: texts are never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 15
# Spaces between words: space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Polynomial hashes modulo 2^64: any odd base has an inverse, so a span's hash follows from two prefixes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Texts:
    """Texts of consecutive rows: ``data[starts[i]:ends[i]]`` holds text ``i`` in UTF-8."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.ends] - total[self.starts]

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Rows with their texts, about ``size`` bytes at a time; a null text reads as an empty one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        cuts = np.union1d(np.flatnonzero(np.diff(offsets[:-1] // size)) + 1,
                          np.arange(CHUNK_ROWS, len(column), CHUNK_ROWS))
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
            start = offsets[low]
            yield batch.slice(low, high - low), Texts(data[start:offsets[high]], offsets[low:high] - start,
                                                      offsets[low + 1:high + 1] - start)


def give_back() -> None:
    """Return freed memory to the system: a worker process keeps it while it waits for its next task, beside others
    that need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def runs(texts: Texts, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes within each text: starts, ends, and each text's first run (one more
    entry closes the last text). Runs also end before each of the bytes ``cuts``."""
    n = len(texts.data)
    edge = np.zeros(n + 1, bool)
    edge[texts.starts] = edge[texts.ends] = True
    if cuts is not None:
        edge[cuts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, np.append(texts.starts, n))
    return starts, np.flatnonzero(closes) + 1, first


def owners(first: np.ndarray) -> np.ndarray:
    """The text each run belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; kept for chunks of the usual size."""
    size = max(n, CHUNK_BYTES + 1)
    if size not in _powers:
        made = []
        for base in (BASE, INVERSE):
            power = np.full(size, base, np.uint64)
            power[0] = 1
            made.append(np.cumprod(power))
        if size > 4 * CHUNK_BYTES:
            return made[0], made[1]
        _powers.clear()
        _powers[size] = (made[0], made[1])
    return _powers[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * MIX
    values ^= values >> np.uint64(29)
    return values * MIX


def prefixes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][:len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' contents, wherever they stand."""
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts])


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive items within a text, and the item each window starts at."""
    n = max(len(hashes) - width + 1, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(BASE) + hashes[k:k + n]
    owner = owners(first)
    at = np.flatnonzero(owner[:n] == owner[width - 1:]) if n else np.zeros(0, np.int64)
    return mix(joined[at]), at
