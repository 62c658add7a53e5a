"""Remove passages that stand in an earlier document already, byte for byte.

A rolling hash picks trigger positions: in every stretch of the least length that
counts as a repeat, the smallest hash of a few bytes. Equal stretches have equal
triggers, so the triggers cut every text into overlapping phrases such that each
stretch lies inside one phrase, and equal stretches inside phrases of one trigger.

- Triggers that one document alone has are out, and with them most of the text.
- The remaining phrases form a dictionary of different phrases, and each text is
  parsed into entries of it. An entry is a repeat in all documents but its first.
- Where a trigger has several entries, these may still share shorter parts. So the
  suffixes of such entries, cut at the least length, are compared as well, once an
  entry however often it occurs.

Triggers and phrases are grouped with partial counts and joined back, however common they
are. The suffixes of one trigger are dealt to as many tasks as the number of its entries asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetrow.llm.stored import StoredTables
from fleetrow.llm.textbytes import EXACT_SECOND, StretchHasher, documents, owners, signed, slices, text_bytes

ENTRIES_PER_PART = 10_000
_TRIGGER_BYTES = 20


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


class _Phrases:
    """Phrases of a slice of texts: text, trigger hash, and first and last start of the stretches in it."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = text_bytes(texts)
        self.doc = self.first = self.last = np.zeros(0, np.int64)
        self.trigger = np.zeros(0, np.uint64)
        n = len(self.data) - length + 1
        if n < 1:
            return
        start = np.arange(len(self.data) - _TRIGGER_BYTES + 1)
        hashes = StretchHasher(self.data)(start, start + _TRIGGER_BYTES)
        bits = np.uint64(max(22, int(len(self.data)).bit_length()))
        # ties go to the first place, in every occurrence alike
        least = _sliding_least((hashes >> bits << bits) | start.astype(np.uint64), length - _TRIGGER_BYTES + 1)
        place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        doc = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        inside = np.flatnonzero(doc[:n] == doc[length - 1:])  # stretches never cross texts
        if len(inside):
            cut = np.flatnonzero((np.diff(place[inside]) != 0) | (np.diff(inside) != 1)) + 1
            self.first = inside[np.concatenate([[0], cut])]
            self.last = inside[np.concatenate([cut - 1, [len(inside) - 1]])]
            self.doc, self.trigger = doc[self.first], hashes[place[self.first]]


def _triggers(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _Phrases(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(found.trigger)), batch.column("doc_id").take(pa.array(found.doc))],
                ["trigger", "doc_id"])
    return run


def _short(x: np.ndarray) -> pa.Array:
    """The low half of 64-bit hashes, which tells apart what another hash does not."""
    return pa.array(x.astype(np.uint32).view(np.int32))


def _parse(length: int):
    """The phrases with one of the text's ``triggers``: first start, number of starts, and hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _Phrases(batch.column("text"), length)
            hit = np.flatnonzero(np.isin(signed(found.trigger), batch.column("triggers").flatten().to_numpy()))
            first, last, doc = found.first[hit], found.last[hit], found.doc[hit]
            whole = StretchHasher(found.data, EXACT_SECOND)(first, last + length)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(doc)) for c in ("doc_id", "version")),
                 pa.array((first - found.offsets[doc]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
                 _short(found.trigger[hit]), pa.array(signed(whole))],
                ["doc_id", "version", "first", "starts", "trigger", "phrase"])
    return run


def _part(suffix: bytes, parts: int) -> int:
    """Which of the ``parts`` of its trigger compares a suffix."""
    return crc32(suffix) % parts if parts > 1 else 0


def _entries(length: int):
    """The bytes of the listed phrases, once for every part that compares some of their suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            data, listed = data.tobytes(), batch.column("phrases")
            doc = np.repeat(np.arange(batch.num_rows), np.asarray(listed.value_lengths()))
            first, starts, trigger, parts = (listed.flatten().field(k) for k in range(4))
            begin = first.to_numpy() + offsets[doc]
            rows, part, phrases = [], [], []
            for row, (at, n, k) in enumerate(zip(begin.tolist(), starts.to_pylist(), parts.to_pylist())):
                phrase = data[at:at + n + length - 1]
                for p in {_part(phrase[i:i + length], k) for i in range(n if k > 1 else 1)}:
                    rows.append(row)
                    part.append(p)
                    phrases.append(phrase)
            rows = np.array(rows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [trigger.take(pa.array(rows)), pa.array(part, pa.int32()), parts.take(pa.array(rows)),
                 *(batch.column(c).take(pa.array(doc[rows])) for c in ("doc_id", "version")),
                 first.take(pa.array(rows)), pa.array(phrases, pa.binary())],
                ["trigger", "part", "parts", "doc_id", "version", "first", "phrase"])
    return run


def _common_suffixes(length: int):
    """Suffixes that an entry of a smaller document has too; rows come by trigger, part and document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = doc = None
        known: set[bytes] = set()  # suffixes in smaller documents
        own: set[bytes] = set()    # and in the document at hand
        for batch in batches:
            rows, start = [], []
            columns = zip(*(c.to_pylist() for c in batch.columns))
            for row, (trigger, part, parts, doc_id, _, first, phrase) in enumerate(columns):
                if (trigger, part) != group:
                    group, doc, known, own = (trigger, part), doc_id, set(), set()
                elif doc_id != doc:
                    known |= own
                    doc, own = doc_id, set()
                for i in range(len(phrase) - length + 1):
                    suffix = phrase[i:i + length]
                    if suffix in known:
                        rows.append(row)
                        start.append(first + i)
                    elif _part(suffix, parts) == part:
                        own.add(suffix)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ("doc_id", "version")), pa.array(start, pa.int32())],
                ["doc_id", "version", "start"])
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        change = np.zeros(len(data) + 1, np.int64)
        for name, step in (("starts", 1), ("ends", -1)):
            lists = batch.column(name)
            sizes = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
            places = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            np.add.at(change, places + np.repeat(offsets[:-1], sizes), step)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        opens[starts] = gone[starts]
        count = lambda mask: pa.array(np.bincount(owners(offsets, np.flatnonzero(mask)), minlength=batch.num_rows))
        kept = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int64)
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone].tobytes())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), count(gone), count(opens), texts.cast(pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, null as none; strings are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``,
    the remaining bytes. Rows that repeat a ``doc_id`` lose what the smaller ids have, not
    what they share. Rows without ``doc_id`` are left out. ``length`` is over 20.

    Whole phrases are equal when 96 bits of hashes are; their suffixes are compared byte for byte.
    """
    # The hash of the text tells apart rows that repeat an id.
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", F.hash("text").alias("version"))
    tables = StoredTables(docs.sparkSession, "passages")

    # Finding the triggers twice is cheaper than keeping them, which takes as much room as the texts.
    triggers = docs.select("doc_id", "text").mapInArrow(_triggers(length), "trigger long, doc_id long")
    shared = tables.store("shared", triggers.groupBy("trigger").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("trigger"))
    own = tables.store("own", triggers.join(shared, "trigger").groupBy("doc_id").agg(
        F.collect_list("trigger").alias("triggers")))
    tables.drop("shared")

    parse = tables.store("parse", docs.join(own, "doc_id").mapInArrow(_parse(length), """doc_id long, version int,
        first int, starts int, trigger int, phrase long"""))
    tables.drop("own")
    entries = tables.store("entries", parse.groupBy("trigger", "phrase").agg(F.min("doc_id").alias("low")))
    related = entries.groupBy("trigger").agg(
        F.min("low").alias("least"), F.max("low").alias("most"),
        F.ceil(F.count("*") / ENTRIES_PER_PART).cast("int").alias("parts")).where("least < most")
    dictionary = tables.store("dictionary", entries.join(related.select("trigger", "parts"), "trigger", "left"))
    tables.drop("entries")
    # Only the first document with an entry can have suffixes that are new beside repeated ones.
    judged = tables.store("judged", parse.join(dictionary, ["trigger", "phrase"])
                          .where("low < doc_id or parts is not null").withColumn("known", F.expr("low < doc_id"))
                          .select("doc_id", "version", "first", "starts", "known",
                                  F.expr("if(known, null, trigger)").alias("trigger"), "parts"))
    tables.drop("parse", "dictionary")

    new = judged.where("not known").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("first", "starts", "trigger", "parts")).alias("phrases"))
    found = (docs.join(new, ["doc_id", "version"])
             .mapInArrow(_entries(length), """trigger int, part int, parts int, doc_id long, version int,
                 first int, phrase binary""")
             .repartition("trigger", "part").sortWithinPartitions("trigger", "part", "doc_id")
             .mapInArrow(_common_suffixes(length), "doc_id long, version int, start int")
             .withColumn("end", F.col("start") + length))
    known = judged.where("known").select(
        "doc_id", "version", F.col("first").alias("start"), (F.col("first") + F.col("starts") + (length - 1)).alias("end"))
    spans = tables.store("spans", known.union(found).groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    tables.drop("judged")
    return docs.join(spans, ["doc_id", "version"], "left").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, what was removed as repeated, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
