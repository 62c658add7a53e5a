"""Pack documents into fixed training windows that all hold the same mixture.

Each source is a queue of token ids. Every window takes from every queue the tokens
its share of the corpus entitles it to; the fraction of a token that a queue is
owed after a window is carried to the next, across tasks as well. Because the
number of tokens a queue has given after any number of windows follows from the
shares alone, every document finds its windows without waiting for others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetrow.llm.textbytes import documents, slices
from fleetrow.llm.tokens import TextEncoder
from fleetrow.runtime import new_run_dir


def _tokenise(tokenizer, end_id: int):
    """Ids of every text, and how many ids its queue holds before it in this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)  # its cache of words ends with the task
        part, given = TaskContext.get().partitionId(), {}
        for batch in slices(batches):
            ids, starts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            before = []
            for queue, size in zip(batch.column("queue").to_pylist(), np.diff(starts).tolist()):
                before.append(given.get(queue, 0))
                given[queue] = before[-1] + size
            wide = ids.max(initial=0) >= 1 << 16
            raw, width = (ids, 4) if wide else (ids.astype("<u2"), 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), pa.array([part] * batch.num_rows, pa.int32()),
                 pa.array(before, pa.int64()), pa.array(np.diff(starts)), pa.array([width] * batch.num_rows, pa.int32()),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
                     None, pa.py_buffer((starts * width).astype(np.int64)), pa.py_buffer(raw)]).cast(pa.binary())],
                ["doc_id", "queue", "part", "before", "doc_tokens", "width", "packed"])
    return run


class _Queue:
    """How far one queue has been emptied after each window, in exact whole numbers."""

    def __init__(self, first: int, size: int, total: int, window: int):
        self.first, self.size, self.total, self.window = first, size, total, window

    def _up_to(self, place: int, windows: int) -> int:
        return min(windows * self.window, self.total) * place // self.total

    def given(self, windows: int) -> int:
        return self._up_to(self.first + self.size, windows) - self._up_to(self.first, windows)

    def pieces(self, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut [start, end) of the queue: (start, end, window, offset in the window)."""
        w = start * self.total // (self.size * self.window)
        while self.given(w) > start:
            w -= 1
        while start < end:
            while (stop := self.given(w + 1)) <= start:
                w += 1
            offset = self._up_to(self.first, w + 1) - self._up_to(self.first, w) + start - self.given(w)
            yield start, min(stop, end), w, offset
            start = stop


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed"):
            rows, numbers, ids = [], [], []
            places = zip(*(batch.column(c).to_pylist() for c in (
                "start_in_queue", "doc_tokens", "first", "size", "total", "width", "packed")))
            for i, (at, n, first, size, total, width, packed) in enumerate(places):
                own = np.frombuffer(packed, f"<u{width}").astype("<u4").tobytes()
                for start, end, w, offset in _Queue(first, size, total, window).pieces(at, at + n):
                    rows.append(i)
                    numbers.append((start - at, end - start, w, offset))
                    ids.append(own[4 * (start - at):4 * (end - at)])
            numbers = np.array(numbers, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *(pa.array(numbers[:, k]) for k in (0, 1)), pa.array(ids, pa.binary()),
                 batch.column("doc_tokens").take(pa.array(rows, pa.int64())),
                 *(pa.array(numbers[:, k]) for k in (2, 3))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_mixture(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                 queue: str = "source") -> DataFrame:
    """Cut all documents into pieces and place them in windows of ``window`` tokens.

    A document is its token ids followed by ``end_id``; a null text has only the
    latter. The target share of each source is its share of all tokens, the only
    mixture that holds to the last window when nothing is dropped or repeated.
    Every window is full but the last one. Documents without a source share one
    queue with those whose source is empty. A repeated row is packed again. Rows
    without ``doc_id`` are left out.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit words), ``doc_tokens``,
    ``sequence_id`` (from 0) and ``offset`` in that window.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "packing")
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())
    rows = docs.where("doc_id is not null").select(
        "doc_id", "text", F.coalesce(F.col(queue).cast("string"), F.lit("")).alias("queue"))
    rows.mapInArrow(_tokenise(tokenizer, end_id), f"""doc_id {docs.schema['doc_id'].dataType.simpleString()},
        queue string, part int, before long, doc_tokens long, width int, packed binary""").write.parquet(f"{run}/tokens")
    tokens = spark.read.parquet(f"{run}/tokens")

    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("queue").agg(F.sum("n").alias("size"))
    sizes = sizes.select("queue", "size", F.coalesce(F.sum("size").over(
        Window.orderBy("queue").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"),
        F.sum("size").over(Window.partitionBy()).alias("total"))
    (parts.withColumn("part_start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
     .join(sizes, "queue").write.parquet(f"{run}/queues"))
    # Written first, so that Spark knows its size when it chooses the join.
    return (tokens.join(spark.read.parquet(f"{run}/queues"), ["queue", "part"])
            .withColumn("start_in_queue", F.col("part_start") + F.col("before"))
            .mapInArrow(_cut(window), f"""doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long,
                length long, ids binary, doc_tokens long, sequence_id long, offset long"""))


def default_tokenizer() -> str:
    """The lower-case word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its window and a checksum of its token ids."""
    return pack_mixture(documents(spark, root), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
