"""Texts as flat byte arrays, so that numpy handles every word of a batch at once.

Words are runs of characters other than ASCII white space.  All positions are byte
offsets into one buffer that holds the texts of a chunk, separated by line feeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.session import scratch_path

# Texts handled together in one numpy pass, in bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# An odd multiplier has an inverse modulo 2**64, which turns prefix sums into hashes of any substring.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content, equal for repeated rows; it survives recomputation of a lost task."""
    return F.xxhash64(*columns)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL gives no bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size_bytes`` of text each."""
    for batch in batches:
        size = np.cumsum(np.asarray(_lengths(batch.column(column))))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + size_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The slices with their texts as bytes."""
    for part in slices(batches, column):
        yield part, text_bytes(part.column(column))


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, 2**bits of each."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        x = np.ones(1, np.uint64)
        for k in range(bits):
            x = np.concatenate([x, x * np.uint64(pow(base, 1 << k, 1 << 64))])
        out.append(x)
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHashes:
    """64-bit hashes of any range of a sequence of values; equal ranges have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(max(21, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Texts:
    """The texts of a chunk as one buffer, with 64-bit hashes of any of its substrings."""

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, self.n)
        self.end = np.cumsum(lengths + 1)
        self.start = self.end - lengths
        self._sums: RangeHashes | None = None

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the index of its first word, with the total at the end."""
        space = SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = edges[0::2], edges[1::2]
        return start, end, np.append(np.searchsorted(start, self.start), len(start))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each substring; equal bytes have equal hashes in whichever chunk."""
        if self._sums is None:
            self._sums = RangeHashes(_BYTE_VALUES[self.data])
        return self._sums(start, end)


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive word hashes; run ``i`` starts at word ``i``."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    return mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


def with_text(docs: DataFrame, *more: str) -> DataFrame:
    """The id, the text (NULL: empty) and the named columns; whatever else the table holds is left out."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a frame that several steps read to the shared work folder, as Parquet, and reads it from there."""
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
