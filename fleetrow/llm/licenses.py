"""Find licence notices in documents by the word bigrams they share with templates."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetrow.llm.license_templates import TEMPLATES
from fleetrow.llm.textbytes import documents, slices

_WORDS = re.compile(r"[^\W_]+")
_CELLS = 1 << 18


class _Matcher:
    """Finds the stretches of a text that are most like a template."""

    def __init__(self, templates: list[tuple[str, str]], similarity: float):
        self.similarity = similarity
        self.sizes, self.names, self.least, self.widths = [], [], [], []
        self.having: dict[tuple[str, str], list[int]] = defaultdict(list)
        # Dice >= s needs the smaller set to have at least s / (2 - s) of the larger one's size.
        ratio = similarity / (2 - similarity)
        for name, text in templates:
            words = _WORDS.findall(text.lower())
            bigrams = set(zip(words, words[1:]))
            if bigrams:
                for b in bigrams:
                    self.having[b].append(len(self.names))
                self.names.append(name)
                self.sizes.append(len(bigrams))
                self.least.append(math.ceil(len(bigrams) * ratio - 1e-9))
                self.widths.append(math.ceil((len(words) - 1) / ratio))

    def _windows(self, t: int, places: np.ndarray, starts: np.ndarray, before: np.ndarray) -> Iterator[tuple]:
        """From each start, the window most like template ``t``: weight, similarity, start, end, template."""
        width, size = self.widths[t], self.sizes[t]
        shared = np.zeros(len(before) + width, bool)
        shared[places] = True
        before = np.concatenate([before, np.full(width, len(before))])  # nothing new after the end
        step = max(1, _CELLS // width)
        for i in range(0, len(starts), step):
            start = starts[i:i + step, None]
            cells = start + np.arange(width)
            new = before[cells] < start
            common, own = np.cumsum(new & shared[cells], 1), np.cumsum(new, 1)
            score = 2 * common / (own + size)
            best = score.argmax(1)
            for row in np.flatnonzero(score.max(1) >= self.similarity):
                at = best[row]
                weight = 3 * common[row, at] - own[row, at] - size  # shared bigrams less the others
                yield int(weight), float(score[row, at]), int(start[row, 0]), int(start[row, 0] + at + 1), t

    def __call__(self, text: str) -> dict[str, float]:
        """Licences in the text and their highest similarity; each place counts for the template that fits it best."""
        words = _WORDS.findall(text.lower())
        bigrams = list(zip(words, words[1:]))
        if self.having.keys().isdisjoint(bigrams):
            return {}
        places = defaultdict(list)
        for i, b in enumerate(bigrams):
            if b in self.having:
                for t in self.having[b]:
                    places[t].append(i)
        found, before = [], None
        for t, at in places.items():
            n = self.least[t]
            if len(at) < n:
                continue
            at = np.array(at)
            starts = at[:len(at) - n + 1][at[n - 1:] - at[:len(at) - n + 1] < self.widths[t]]
            if len(starts):
                if before is None:
                    last: dict[tuple[str, str], int] = {}
                    before = np.empty(len(bigrams), np.int64)
                    for i, b in enumerate(bigrams):
                        before[i], last[b] = last.get(b, -1), i
                found += self._windows(t, at, starts, before)
        best: dict[str, float] = {}
        taken = np.full(len(bigrams) if found else 0, -1)
        ids = {name: i for i, name in enumerate(dict.fromkeys(self.names))}
        for _, score, start, end, t in sorted(found, key=lambda f: (-f[0], -f[1], f[4], f[2])):
            name, place = self.names[t], taken[start:end]
            if (place == -1).all():
                place[:] = ids[name]
            elif not (place == ids[name]).all():
                continue
            best[name] = max(score, best.get(name, 0))
        return best


def _scan(templates: list[tuple[str, str]], similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = _Matcher(templates, similarity)
        for batch in slices(batches):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                rows += [(i, *found) for found in sorted(match(text or "").items())]
            row, name, score = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()),
                 pa.array(score, pa.float64())], ["doc_id", "license", "similarity"])
    return run


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  similarity: float = 0.8) -> DataFrame:
    """Licences named in each document: ``doc_id``, ``license`` and the highest ``similarity``.

    Stretches of about a template's length are compared with it as lower-case words,
    wherever they start; the similarity is the Dice coefficient of the sets of word
    bigrams. Where several licences fit one place, the one that fits best counts. Documents
    without a match, null and empty texts among them, have no row; a repeated row has
    its matches again. Rows without ``doc_id`` are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_scan(templates, similarity), f"doc_id {kind}, license string, similarity double")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Documents that carry a licence notice or text, and which."""
    return find_licenses(documents(spark, root))
