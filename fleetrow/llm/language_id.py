"""Tell a text's language by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetrow.llm.counts import COUNTS, collect_counts, count_rows
from fleetrow.llm.textbytes import documents, slices

BUCKETS = 1 << 16
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
_SMOOTHING = 0.5
_END = 0   # between texts; n-grams never reach across it
_GAP = 32  # any run of characters that are not letters
_folded: list[np.ndarray] = []


def _fold() -> np.ndarray:
    """Per code point: the lower-case letter, or a gap."""
    if not _folded:
        table = np.full(0x110000, _GAP, np.uint32)
        for c in range(0x110000):
            if (letter := chr(c)).isalpha():
                low = letter.lower()
                table[c] = ord(low) if len(low) == 1 else c
        table[0] = _END
        _folded.append(table)
    return _folded[0]


class _Grams:
    """Buckets of all bigrams and trigrams of a slice of texts, and the text of each."""

    def __init__(self, texts: pa.Array):
        texts = [(t or "").replace("\0", " ") for t in texts.to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64) + 1
        codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _fold()[codes]
        keep = codes != _GAP
        keep[1:] |= codes[:-1] != _GAP
        doc = np.repeat(np.arange(len(texts)), sizes)
        self.letters = np.bincount(doc[(codes != _GAP) & (codes != _END)], minlength=len(texts))
        codes, doc = codes[keep], doc[keep]
        two = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
        inside = (codes[:-1] != _END) & (codes[1:] != _END)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
        both = inside[:-1] & inside[1:]
        self.bucket = np.concatenate([self._scatter(two[inside]), self._scatter(three[both])])
        self.doc = np.concatenate([doc[:-1][inside], doc[:-2][both]])

    @staticmethod
    def _scatter(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        return (x >> np.uint32(16)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: n-grams by bucket and, behind them, documents."""
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        grams = _Grams(batch.column("text"))
        labels = batch.column("lang").dictionary_encode()
        label = labels.indices.to_numpy()
        names = labels.dictionary.to_pylist()
        table = np.bincount(label[grams.doc] * np.int64(BUCKETS) + grams.bucket,
                            minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
        for name, counts, docs in zip(names, table, np.bincount(label, minlength=len(names))):
            total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
            total[:-1] += counts
            total[-1] += docs
    yield from count_rows(totals)


@dataclass
class LanguageModel:
    """``weights[language, bucket]`` and ``prior[language]`` are log-probabilities."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all ``docs`` with a ``text`` and a ``lang``.

    What is learned has ``BUCKETS`` numbers per language; more than ``MAX_LANGUAGES``
    different labels are an error, as they are no languages then.
    """
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    if rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    totals = collect_counts(rows.mapInArrow(_count, COUNTS), BUCKETS + 1)
    languages = sorted(totals)
    table = np.array([totals[x] for x in languages], np.float64).reshape(-1, BUCKETS + 1)
    grams, n_docs = table[:, :-1] + _SMOOTHING, table[:, -1]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)),
                         np.log(n_docs / max(n_docs.sum(), 1)))


def _predict(shared, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in slices(batches):
            n = batch.num_rows
            if model.languages:
                grams = _Grams(batch.column("text"))
                total = np.array([np.bincount(grams.doc, weights=w[grams.bucket], minlength=n)
                                  for w in model.weights]) + model.prior[:, None]
                best = total.argmax(axis=0)
                sure = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
                known = grams.letters > 0
            else:
                best, sure, known = np.zeros(n, int), np.zeros(n), np.zeros(n, bool)
            made = {"lang_pred": pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                                          pa.string()),
                    "score": pa.array(np.where(known, sure, 0.0))}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], columns)
    return run


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    ``lang_pred`` is the likeliest learned language (ties: first by name) and
    ``score`` its posterior probability. A text that is null or has no letters is
    ``und`` with score 0, and so is every text if nothing was learned.
    """
    made = {"lang_pred": StringType(), "score": DoubleType()}
    schema = StructType([f for f in docs.schema if f.name not in made]
                        + [StructField(name, kind) for name, kind in made.items()])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(*schema.names[:-2]).mapInArrow(_predict(shared, schema.names), schema)


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their id, is held out of
    the training to measure accuracy on.
    """
    docs = documents(spark, root).where("doc_id is not null").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")
