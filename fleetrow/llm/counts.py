"""Sums of fixed-size count arrays over all tasks, and bounded blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

BLOCK = 1 << 12
COUNTS = "name string, block int, counts binary"


def count_rows(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What one task has counted, as rows of ``COUNTS``: a row for each part that is not all zero."""
    for name, total in counts.items():
        parts = {b: total[b * BLOCK:(b + 1) * BLOCK] for b in range(-(-len(total) // BLOCK))}
        parts = {b: part for b, part in parts.items() if part.any()}
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(parts), pa.string()), pa.array(list(parts), pa.int32()),
             pa.array([part.astype("<i8").tobytes() for part in parts.values()], pa.binary())],
            ["name", "block", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for name, block, counts in zip(*(c.to_pylist() for c in batch.columns)):
            counts = np.frombuffer(counts, "<i8")
            held = sums.get((name, block))
            sums[name, block] = counts.copy() if held is None else held + counts
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.int32()),
         pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["name", "block", "counts"])


def collect_counts(rows: DataFrame, size: int) -> dict[str, np.ndarray]:
    """Add up the rows of ``count_rows`` of all tasks; each name has ``size`` counts."""
    totals: dict[str, np.ndarray] = {}
    for name, block, counts in rows.repartition("name", "block").mapInArrow(_add_up, COUNTS).toLocalIterator():
        counts = np.frombuffer(bytes(counts), "<i8")
        totals.setdefault(name, np.zeros(size, np.int64))[block * BLOCK:block * BLOCK + len(counts)] = counts
    return totals


def row_blocks(rows: DataFrame, most: int) -> Iterator[list[Row]]:
    """The rows in blocks of at most ``most``; the driver holds one block at a time."""
    block = []
    for row in rows.toLocalIterator():
        block.append(row)
        if len(block) == most:
            yield block
            block = []
    if block:
        yield block
