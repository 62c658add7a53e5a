"""Remove lines that many documents share.

Every line is normalised and hashed; the documents per hash are counted; lines
found in too many documents are dropped everywhere but in one of them, and the
other lines are put together again in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetrow.llm.textbytes import (FOLDED, FOLDED_SECOND, StretchHasher, documents, mix, owners,
                                    signed, slices, text_bytes)

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_DROPPED = "__dropped_line_keys"


class _Lines:
    """The lines of a slice of texts: their owner, place, key and length of the key."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        breaks = np.flatnonzero(self.data == 10)
        holder = owners(offsets, breaks)
        n = len(offsets) - 1
        self.doc = np.sort(np.concatenate([holder, np.arange(n)]), kind="stable")
        self.start = np.sort(np.concatenate([breaks + 1, offsets[:-1]]), kind="stable")
        self.end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        solid = np.flatnonzero(~_SPACE[self.data])
        first, last = np.searchsorted(solid, self.start), np.searchsorted(solid, self.end)
        filled = last > first
        self.key_start, self.key_end = self.start.copy(), self.start.copy()
        self.key_start[filled] = solid[first[filled]]
        self.key_end[filled] = solid[last[filled] - 1] + 1
        points = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        self.length = points[self.key_end] - points[self.key_start]

    def keys(self, values: np.ndarray) -> np.ndarray:
        return StretchHasher(self.data, values)(self.key_start, self.key_end)


def _line_keys(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _Lines(batch.column("text"))
            long = lines.length >= min_chars
            first, second = lines.keys(FOLDED)[long], lines.keys(FOLDED_SECOND)[long]
            doc = lines.doc[long]
            order = np.lexsort((first, doc))
            doc, first, second = doc[order], first[order], second[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[new])), pa.array(signed(first[new])),
                 pa.array(signed(second[new]))], ["doc_id", "key", "key2"])
    return emit


def _without_dropped(columns: list[str]):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _Lines(batch.column("text"))
            n_lines = np.bincount(lines.doc, minlength=batch.num_rows)
            lists = batch.column(_DROPPED)
            sizes = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
            texts = batch.column("text").fill_null("")
            n_dropped = np.zeros(batch.num_rows, np.int64)
            if sizes.sum():
                salt = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))
                gone = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                gone = gone ^ np.repeat(salt, sizes)
                drop = np.isin(lines.keys(FOLDED) ^ salt[lines.doc], gone)
                n_dropped = np.bincount(lines.doc[drop], minlength=batch.num_rows)
                texts = texts.to_pylist()
                first_line = np.concatenate([[0], np.cumsum(n_lines)])
                data = lines.data.tobytes()
                for i in np.flatnonzero(n_dropped):
                    own = range(first_line[i], first_line[i + 1])
                    texts[i] = b"\n".join(data[lines.start[k]:lines.end[k]]
                                          for k in own if not drop[k]).decode()
                texts = pa.array(texts, pa.string())
            made = {"text": texts, "n_lines": pa.array(n_lines, pa.int64()),
                    "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [made[c] if c in made else batch.column(c) for c in columns], columns)
    return apply


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents hold.

    A line's key is the line without white space at its ends and with A-Z in lower
    case; keys under ``min_chars`` characters are never dropped. The document with
    the largest ``doc_id`` among a key's holders keeps all its lines of that key.

    Returns all columns of ``docs`` with ``text`` rewritten, and ``n_lines`` (before
    dropping) and ``n_dropped``, which replace columns of those names. A null or
    empty text is one empty line. A repeated row counts as one more document. Rows
    without ``doc_id`` are left out.
    """
    docs = docs.where("doc_id is not null")
    keys = docs.select("doc_id", "text").mapInArrow(
        _line_keys(min_chars), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, key2 long")
    repeated = (keys.groupBy("key", "key2").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
                .where(F.col("holders") >= min_docs).drop("holders"))
    dropped = (keys.join(repeated, ["key", "key2"]).where("doc_id < keeper")
               .groupBy("doc_id").agg(F.collect_set("key").alias(_DROPPED)))
    kept = [f for f in docs.schema if f.name not in ("n_lines", "n_dropped")]
    schema = StructType([StructField("text", StringType()) if f.name == "text" else f for f in kept]
                        + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return (docs.select(*[f.name for f in kept]).join(dropped, "doc_id", "left")
            .mapInArrow(_without_dropped(schema.names), schema))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text that stays."""
    docs = documents(spark, root).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
