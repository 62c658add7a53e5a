"""Find near copies by SimHash fingerprints that differ in few bits, with BK-trees.

A BK-tree holds fingerprints; a child hangs at its Hamming distance to its parent. Whatever
lies within a radius of a fingerprint is found along the edges whose distance to the parent
is that of the fingerprint, give or take the radius. Two fingerprints that differ in r bits
agree in two of r + 2 blocks of bits at least, so each pair of blocks deals the fingerprints
into shards with a tree each, and no fingerprint has to meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from fleetrow.llm.components import connected_components
from fleetrow.llm.stored import store
from fleetrow.llm.terms import LOWER, NOT_SPACE, runs
from fleetrow.llm.textbytes import documents, signed, slices, text_bytes
from fleetrow.runtime import new_run_dir

MOST_IN_TREE = 1 << 16
_SEED = 42
_AT_ONCE = 1 << 20


def _word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, list[bytes]]:
    """All word n-grams of the texts in order, joined by single spaces; a shorter text is one of all its words."""
    data, offsets = text_bytes(texts)
    inside = NOT_SPACE[data]
    doc, start, end = runs(inside, offsets)
    after = end[end < len(data)]
    gaps = after[~inside[after]]  # one space stays behind every word
    kept, folded = inside.copy(), LOWER[data]
    kept[gaps], folded[gaps] = True, 32
    place = np.concatenate([[0], np.cumsum(kept)])
    first = np.searchsorted(doc, doc)
    last = np.minimum(np.arange(len(doc)) + width, np.searchsorted(doc, doc, "right")) - 1
    whole = (last - np.arange(len(doc)) == width - 1) | (first == np.arange(len(doc)))
    text = folded[kept].tobytes()
    return doc[whole], [text[a:b] for a, b in zip(place[start][whole].tolist(), place[end][last][whole].tolist())]


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, shingles = _word_shingles(batch.column("text"), width)
            hashes = np.array([xxh64_intdigest(s, _SEED) for s in shingles], ">u8")
            found = np.zeros(batch.num_rows, np.uint64)
            if len(doc):
                starts = np.flatnonzero(np.diff(doc, prepend=-1))
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
                ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
                n = np.diff(starts, append=len(doc))
                found[doc[starts]] = np.packbits(2 * ones > n[:, None], axis=1).view(">u8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(found))], ["doc_id", "bits"])
    return run


class BKTrees:
    """One BK-tree for each group of neighbouring fingerprints with equal ``group``."""

    def __init__(self, bits: np.ndarray, group: np.ndarray, radius: int):
        self.bits, self.radius = bits, radius
        self.root = np.searchsorted(group, group)
        # the child of a node at each distance; the margins are never filled
        self.child = np.full((len(bits), 65 + 2 * radius), -1, np.int32)
        left, at = np.flatnonzero(self.root != np.arange(len(bits))), self.root.copy()
        while len(left):
            edge = radius + np.bitwise_count(bits[left] ^ bits[at[left]]).astype(np.int64)
            self.child[at[left], edge] = left  # one of all that fall on an edge becomes the child
            at[left] = self.child[at[left], edge]
            left = left[at[left] != left]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints of one tree within the radius, in parts."""
        ahead = [(np.arange(len(self.bits)), self.root)]
        while ahead:
            seeker, node = ahead.pop()
            if len(seeker) > _AT_ONCE:
                ahead.append((seeker[_AT_ONCE:], node[_AT_ONCE:]))
                seeker, node = seeker[:_AT_ONCE], node[:_AT_ONCE]
            distance = np.bitwise_count(self.bits[seeker] ^ self.bits[node]).astype(np.int64)
            near = (distance <= self.radius) & (seeker < node)
            yield seeker[near], node[near]
            edges = distance[:, None] + np.arange(2 * self.radius + 1)
            nodes = self.child[node[:, None], edges]
            row, column = np.nonzero(nodes >= 0)
            if len(row):
                ahead.append((seeker[row], nodes[row, column].astype(np.int64)))


def _least_labels(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n things the smallest that pairs connect it with."""
    label = np.arange(n)
    for a, b in pairs:
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label != label[label]).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    return label


def _links(radius: int):
    """Links that hold together what lies within the radius in one shard; rows come by shard."""
    def linked(shard: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((ids, shard))
        shard, bits, ids = shard[order], bits[order].view(np.uint64), ids[order]
        label = _least_labels(len(ids), BKTrees(bits, shard, radius).neighbours())
        more = label != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[more]), pa.array(ids[label[more]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([x, y.to_numpy()]) for x, y in zip(held, batch.columns)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole >= MOST_IN_TREE:  # the last shard may go on
                yield linked(*(x[:whole] for x in held))
                held = [x[whole:] for x in held]
        yield linked(*held)
    return run


def near_copies(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Classes of documents whose SimHash fingerprints chains of small differences connect.

    A fingerprint's bit is set if it is set in over half of the XXH64 hashes (seed 42) of the
    text's ``width``-word shingles, repeats included (A-Z in lower case, words split at white
    space and joined by single spaces; a shorter text is one shingle). Texts without words and
    null texts have the fingerprint 0 and are linked like any other.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the class. A repeated row is repeated in the result. Rows without ``doc_id``
    are left out.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    every = store(docs.mapInArrow(_fingerprints(width), "doc_id long, bits long"), f"{folder}/all")
    distinct = store(every.groupBy("bits").agg(F.min("doc_id").alias("id")), f"{folder}/distinct")

    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [int(signed(np.array([sum(1 << int(i) for block in pair for i in block)], np.uint64))[0])
             for pair in combinations(blocks, 2)]
    dealt = distinct.select("bits", "id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])).alias("shard"))
    # A shard too large for one tree is cut into parts; each two parts meet in one tree.
    large = store(dealt.groupBy("shard").agg(F.ceil(2 * F.count("*") / MOST_IN_TREE).alias("parts")).where("parts > 1"),
                  f"{folder}/large")
    dealt = (dealt.join(large, "shard", "left").withColumn("part", F.expr("pmod(xxhash64(bits, 1), coalesce(parts, 1))"))
             .withColumn("other", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
             .withColumn("shard", F.expr("if(parts is null, shard, xxhash64(shard, least(part, other), greatest(part, other)))")))
    links = (dealt.select("shard", "bits", "id").repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_links(radius), "a long, b long"))
    components = connected_components(links)
    classes = distinct.join(components, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return every.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents by fingerprints of three-word shingles at most two bits apart."""
    return near_copies(documents(spark, root))
