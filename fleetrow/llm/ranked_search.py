"""Rank all documents for many items at once, adding up what items have in common only once.

Items of one query set share many terms. Term sets that several items hold are found
beforehand and form a graph: each node adds two others, terms or earlier nodes. A task
keeps one accumulator per node for the documents at hand, computes each once, and adds
up an item's score from the few nodes that cover its terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetrow.llm.counts import COUNTS, collect_counts, count_rows, row_blocks
from fleetrow.llm.stored import store
from fleetrow.llm.terms import LETTERS_AND_DIGITS, terms
from fleetrow.llm.textbytes import documents, slices
from fleetrow.runtime import new_run_dir

ITEMS_PER_PASS = 10_000
_CELLS = 1 << 21


class SharedSums:
    """Sums over the terms of many items, with the parts that items share as nodes of a graph.

    ``rounds`` holds, one array a round, the two parts of each new node; nodes are numbered
    after the ``n_terms`` terms, in order. ``parts`` are the nodes of all items in a row.
    """

    def __init__(self, items: list[list[int]], n_terms: int):
        holders = Counter(t for item in items for t in item)
        covers = [sorted(item, key=lambda t: (-holders[t], t)) for item in items]
        self.n_nodes, self.rounds = n_terms, []
        while True:
            common = Counter(pair for cover in covers for pair in zip(cover, cover[1:]))
            chosen = [self._disjoint(cover, common) for cover in covers]
            used = Counter(pair for pairs in chosen for pair in pairs)
            nodes = {pair: self.n_nodes + i for i, pair in enumerate(p for p, n in used.items() if n > 1)}
            if not nodes:
                break
            self.rounds.append(np.array(list(nodes), np.int64))
            self.n_nodes += len(nodes)
            covers = [self._replaced(cover, nodes.keys() & set(pairs), nodes) for cover, pairs in zip(covers, chosen)]
        self.parts = np.array([node for cover in covers for node in cover], np.int64)
        self.starts = np.cumsum([0] + [len(cover) for cover in covers])[:-1]

    @staticmethod
    def _disjoint(cover: list[int], common: Counter) -> list[tuple[int, int]]:
        """Neighbours that other items have too and that do not overlap, the more common first of any two."""
        pairs, at = [], 0
        while at + 1 < len(cover):
            pair, following = tuple(cover[at:at + 2]), tuple(cover[at + 1:at + 3])
            if common[pair] > 1 and common[pair] >= common.get(following, 0):
                pairs.append(pair)
                at += 1
            at += 1
        return pairs

    @staticmethod
    def _replaced(cover: list[int], pairs: set[tuple[int, int]], nodes: dict[tuple[int, int], int]) -> list[int]:
        new, at = [], 0
        while at < len(cover):
            pair = tuple(cover[at:at + 2])
            new.append(nodes[pair] if pair in pairs else cover[at])
            at += 2 if pair in pairs else 1
        return new

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Items by columns, from terms by columns."""
        sums = np.empty((self.n_nodes, values.shape[1]), np.int64)
        done = len(values)
        sums[:done] = values
        for pairs in self.rounds:
            sums[done:done + len(pairs)] = sums[pairs[:, 0]] + sums[pairs[:, 1]]
            done += len(pairs)
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


def _postings(shared):
    """Per document with a term: its number of terms, and which of the wanted terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in slices(batches):
            doc, found = terms(batch.column("text"), LETTERS_AND_DIGITS)
            n = np.bincount(doc, minlength=batch.num_rows)
            at = pc.fill_null(pc.index_in(found, wanted), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            pair, tf = np.unique((doc * len(wanted) + at)[at >= 0], return_counts=True)
            sizes = np.bincount(pair // max(1, len(wanted)), minlength=batch.num_rows)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pair % max(1, len(wanted)), tf)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists],
                                             ["doc_id", "n", "terms", "tf"]).filter(pa.array(n > 0))
    return run


def _statistics(size: int):
    """Documents per term, then the number of documents and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            total[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            total[size:] += batch.num_rows, pc.sum(batch.column("n")).as_py() or 0
        yield from count_rows({"": total})
    return run


def _best(shared, top: int):
    """The best documents that a task has met for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, sums, weights, n_docs, n_terms = shared.value
        held = [np.zeros(0, np.int64)] * 3  # item, score, document
        least = np.ones(len(item_ids), np.int64)
        most = max(1, _CELLS // (sums.n_nodes + len(sums.parts)))
        for batch in (b.slice(i, most) for b in batches for i in range(0, b.num_rows, most)):
            doc = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            term, tf = batch.column("terms").flatten().to_numpy(), batch.column("tf").flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
            values = np.zeros((len(weights), batch.num_rows), np.int64)
            values[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            scores = sums(values)
            item, column = np.nonzero(scores >= least[:, None])
            new = [item, scores[item, column], batch.column("doc_id").to_numpy()[column]]
            item, score, doc = (np.concatenate(x) for x in zip(held, new))
            order = np.lexsort((doc, -score, item))
            rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
            held = [x[order[rank < top]] for x in (item, score, doc)]
            full = order[rank == top - 1]
            least[item[full]] = score[full]
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[held[0]]), pa.array(held[2]), pa.array(held[1])],
                                         ["item_id", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item by a length-aware term weighting in whole numbers.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. A term is a run of letters, digits and characters beyond ASCII, A-Z in lower
    case. A document's score adds up, over the different terms of the item, the term's rarity
    times a share that grows with its occurrences and shrinks with the document's length.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores by ascending
    ``doc_id``. Only scores above 0 count, so an item without terms or matches has no rows.
    Null texts have no terms. Rows of one ``item_id`` make one item; repeated documents are
    ranked each on its own. Rows without an id are left out.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "search")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = (items.where("item_id is not null").groupBy(F.col("item_id").cast("long"))
             .agg(F.concat_ws(" ", F.collect_list("text")).alias("text")))
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for number, block in enumerate(row_blocks(items, ITEMS_PER_PASS)):
        owner, words = terms(pa.array([r.text for r in block], pa.string()), LETTERS_AND_DIGITS)
        words = words.dictionary_encode()
        sets = [set() for _ in block]
        for i, term in zip(owner.tolist(), words.indices.to_pylist()):
            sets[i].add(term)
        filled = [i for i, s in enumerate(sets) if s]
        if not filled:
            continue
        size = len(words.dictionary)
        postings = store(docs.mapInArrow(_postings(spark.sparkContext.broadcast(words.dictionary)),
                                         "doc_id long, n long, terms array<int>, tf array<int>"), f"{folder}/{number}")
        counts = collect_counts(postings.mapInArrow(_statistics(size), COUNTS), size + 2).get("")
        if counts is None:
            continue
        n_docs, n_terms = counts[size:].tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts[:size].tolist()])
        shared = spark.sparkContext.broadcast((
            np.array([block[i].item_id for i in filled]), SharedSums([list(sets[i]) for i in filled], size),
            weights, n_docs, n_terms))
        found.append(postings.mapInArrow(_best(shared, top), "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
