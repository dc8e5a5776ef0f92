"""Whole-batch tokenisation with numpy, shared by the corpus operators.

Text arrives in Arrow batches. A few hundred documents at a time are joined
into one byte array, words are found by byte class, and every word gets a
64-bit hash from prefix sums, so no Python code runs per word. Memory follows
``BLOCK_BYTES`` or the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
_STEP = 0x9E3779B97F4A7C15                      # odd, so it has an inverse modulo 2^64
_SALT = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _table(inside) -> np.ndarray:
    return np.array([bool(inside(b)) for b in range(256)])


# Words made of ASCII digits and letters and all non-ASCII characters.
ALNUM = _table(lambda b: b >= 0x80 or chr(b).isalnum())
# Words made of everything but ASCII white space.
NON_SPACE = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def blocks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with at most ``BLOCK_BYTES`` of text (or one row), and their texts."""
    for batch in batches:
        column_bytes = batch.column(column).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(column_bytes), 0).to_pylist()
        first, size = 0, 0
        for i, more in enumerate([*sizes, None]):
            if i > first and (more is None or size + more > BLOCK_BYTES or i - first >= BLOCK_ROWS):
                yield batch.slice(first, i - first), [t or b"" for t in column_bytes.slice(first, i - first).to_pylist()]
                first, size = i, 0
            size += more or 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    series = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    series[0] = 1
    return np.cumprod(series)


def _long_sum(piece: np.ndarray) -> np.uint64:
    """What ``hash_spans`` sums up over one span, a block at a time."""
    total = 0
    for at in range(0, len(piece), BLOCK_BYTES):
        part = _SALT[piece[at:at + BLOCK_BYTES]]
        total += int((part * _powers(_STEP)[:len(part)]).sum(dtype=np.uint64)) * pow(_STEP, at, 1 << 64)
    return np.uint64(total % (1 << 64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; starts and ends never decrease.

    With ``prefixes``, one more row for each length: hashes of the spans cut to so many bytes.
    """
    out = np.empty((1 + len(prefixes), len(starts)), dtype=np.uint64)
    inverse = pow(_STEP, -1, 1 << 64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        if ends[i] - base > BLOCK_BYTES:        # longer than any table
            out[:, i] = [_long_sum(data[base:min(ends[i], base + n)]) for n in (ends[i], *prefixes)]
            i += 1
            continue
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        piece = data[base:int(ends[j - 1])]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_SALT[piece] * _powers(_STEP)[:len(piece)], out=sums[1:])
        at, stop = starts[i:j] - base, ends[i:j] - base
        before, scale = sums[at], _powers(inverse)[at]
        out[0, i:j] = (sums[stop] - before) * scale
        for row, n in enumerate(prefixes, 1):
            out[row, i:j] = (sums[np.minimum(at + n, stop)] - before) * scale
        i = j
    return mix(out) if prefixes else mix(out[0])


class Words:
    """The words of a block of texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``doc`` is the
    index of each word's text, ``first`` the index of each text's first word
    (with one more entry at the end), ``hashes`` the words' hashes.
    """

    def __init__(self, texts: list[bytes], inside: np.ndarray = ALNUM, lower: bool = True):
        raw = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
        self.data = LOWER[raw] if lower else raw
        self.text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        flags = inside[self.data]
        edges = np.flatnonzero(flags[1:] != flags[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        return self._hashes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-word sequences inside one text, and their first words."""
        h = self.hashes
        if len(h) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(len(h) - n + 1, dtype=np.uint64)
        for k in range(n):
            total += h[k:len(h) - n + 1 + k] * np.uint64(pow(_STEP, 2 * k + 1, 1 << 64))
        at = np.flatnonzero(self.doc[:len(total)] == self.doc[n - 1:])
        return mix(total[at]), at


def add_vectors(parts: DataFrame) -> np.ndarray:
    """Sum the equally long int64 vectors in the binary column ``v``.

    Tasks emit one vector each. Sixteen tasks add them up as a stream and one
    adds up their sums, so the driver receives a single vector.
    """
    def add(batches):
        total = None
        for batch in batches:
            for value in batch.column(0):
                v = np.frombuffer(value.as_buffer(), dtype=np.int64)
                total = v.copy() if total is None else total + v
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["v"])

    row = parts.repartition(16).mapInArrow(add, "v binary").repartition(1).mapInArrow(add, "v binary").first()
    return np.frombuffer(row.v, dtype=np.int64) if row else np.zeros(0, np.int64)


def vector_batch(v: np.ndarray) -> pa.RecordBatch:
    """One row for :func:`add_vectors`."""
    return pa.RecordBatch.from_arrays([pa.array([v.astype(np.int64).tobytes()], pa.binary())], ["v"])


class HashBitmap:
    """One bit for each known 64-bit hash, to leave out most others before a shuffle.

    There are 32 to 64 bits a hash, within bounds of 128 KB and 128 MB. So a very large set lets more
    others pass, but never loses one of its own.
    """

    LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30

    def __init__(self, hashes: DataFrame, column: str, size: int):
        self.bits = min(max(1 << (32 * size).bit_length(), self.LEAST_BITS), self.MOST_BITS)
        place = F.pmod(column, F.lit(self.bits)) + 1
        rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("part")).collect())     # bits / 8 bytes at most
        parts = np.zeros((self.bits // 32768, 4096), dtype=np.uint8)
        for r in rows:
            parts[r.bucket - 1] = np.frombuffer(r.part, dtype=np.uint8)
        self.shared = hashes.sparkSession.sparkContext.broadcast(parts.ravel())

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be known; used inside of tasks."""
        place = (hashes & np.uint64(self.bits - 1)).astype(np.int64)
        return ((self.shared.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)


def documents(spark, tables_dir: str) -> DataFrame:
    """The documents table of a tables folder."""
    from furlong.sources.tables import read_table
    return read_table(spark, tables_dir, "documents")
