"""Vectorised work on the UTF-8 bytes of many texts at once.

Tasks receive Arrow batches; these helpers cut them into slices of bounded size
and hash any stretch of bytes in them without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit words (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(seed: int, fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 0x51ED270B))
    if fold_case:
        values[65:91] = values[97:123]
    return values


EXACT = _byte_values(1, False)
EXACT_SECOND = _byte_values(2, False)
FOLDED = _byte_values(1, True)
FOLDED_SECOND = _byte_values(2, True)


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + (1 << 18)), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 4 * SLICE_BYTES:  # one huge text does not stay in memory
            _powers[base] = table
    return table


class StretchHasher:
    """Hashes of any stretch [start, end) of a byte array, in constant time each.

    Equal bytes give equal hashes wherever they stand. ``values`` gives each byte
    its 64-bit value; ``FOLDED`` treats A-Z as a-z.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(values[data], _power_table(_BASE, len(data))[:len(data)], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about max_bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The index of the text that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit words as Spark's signed longs."""
    return x.view(np.int64)
