"""Find benchmark items in documents, also when a few characters differ.

An item with an error budget of k edits is cut into k + 1 pieces. Wherever the item
stands with at most k edits, one piece is untouched, so exact hits of pieces give
all places to look at; there the edit distance is computed bit-parallel.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetrow.llm.counts import row_blocks
from fleetrow.llm.textbytes import documents, slices

ITEMS_PER_PASS = 10_000
_WORDS = re.compile(r"[^\W_]+")


def normalised(text: str | None) -> str:
    """Lower-case words and numbers with one space between them."""
    return " ".join(_WORDS.findall((text or "").lower()))


def closest(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text`` (Myers)."""
    masks = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, last = (1 << len(item)) - 1, len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = score
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += (up >> last & 1) - (down >> last & 1)
        if score < best:
            best = score
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
    return best


class _Finder:
    """Finds items in texts that have a space at both ends; short ones only as whole words without edits."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.items = [(key, text, int(len(text) * error_rate)) if len(text) >= min_chars else (key, f" {text} ", 0)
                      for key, text in items]
        pieces = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def __call__(self, text: str) -> Iterator[tuple[int, int]]:
        """Items within their error budget, each with its least distance."""
        starts = defaultdict(set)
        for end, places in self.pieces.iter(text):
            for number, piece_end in places:
                starts[number].add(end + 1 - piece_end)
        for number, found in starts.items():
            key, item, budget = self.items[number]
            if any(s >= 0 and text.startswith(item, s) for s in found):
                yield key, 0
                continue
            best, found = budget + 1, sorted(found)
            first = 0
            for i, start in enumerate(found):  # places that overlap are looked at together
                if i + 1 == len(found) or found[i + 1] - start > len(item):
                    window = text[max(0, found[first] - budget):start + len(item) + budget]
                    best = min(best, closest(item, window))
                    first = i + 1
            if best <= budget:
                yield key, best


def _search(shared, error_rate: float, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _Finder(shared.value, error_rate, min_chars)
        lengths = {key: len(text) for key, text in shared.value}
        for batch in slices(batches):
            hits = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist())
                    for hit in find(f" {normalised(text)} ")]
            row, item, distance = zip(*hits) if hits else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(distance, pa.int32()), pa.array([lengths[i] for i in item], pa.int32())],
                ["doc_id", "item_id", "distance", "item_chars"])
    return run


def find_benchmark_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
                         min_chars: int = 40) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``, ``distance``, ``item_chars``.

    Both sides are compared as lower-case words with single spaces. An item matches
    where its edit distance to a part of the document is at most ``error_rate`` of
    its length. Items under ``min_chars`` characters match only as whole words without
    edits; ``item_chars``, the length of the item, tells how much a match says. Items
    without words match nothing. ``items`` (``item_id``, ``text``)
    are searched in blocks of ``ITEMS_PER_PASS``, one pass over ``docs`` each.
    Repeated items count once; a repeated document row gives its pairs again. Rows
    without ``doc_id`` or ``item_id`` are left out.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, distance int, item_chars int"
    context, found = docs.sparkSession.sparkContext, docs.sparkSession.createDataFrame([], schema)
    for block in row_blocks(items.where("item_id is not null").select("item_id", "text").distinct(), ITEMS_PER_PASS):
        texts = [(key, text) for key, text in ((r[0], normalised(r[1])) for r in block) if text]
        if texts:
            found = found.union(docs.mapInArrow(_search(context.broadcast(texts), error_rate, min_chars), schema))
    return found


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the ``benchmark`` table, with the edit distance of each."""
    return find_benchmark_items(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
