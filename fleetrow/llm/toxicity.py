"""Flag toxic documents with a chain of linear classifiers.

The categories are predicted one after another, and each classifier also sees the
probabilities of the categories before it. It is trained on probabilities that came
from models which had not seen the document, as it will be when it is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetrow.llm.textbytes import FOLDED, StretchHasher, documents, owners, slices, text_bytes

BUCKETS = 1 << 18
_FOLDS = 3
_STEPS = 80
_LEAST_DOCUMENTS = 4  # a feature of few documents only tells them apart
_LEAST_DEVIATION = 5  # standard deviations from how often a feature meets the category by chance
_BEGINNINGS = (4, 6)  # bytes; inflected forms of a word share them

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of words and word beginnings of each text: (text, bucket), sorted."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    first = np.zeros(len(inside), bool)
    first[offsets + 1] = True  # a word ends where its text ends
    change = inside[1:] & (~inside[:-1] | first[1:])
    start = np.flatnonzero(change)
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first[1:]))
    end = end[end > 0]
    hashed = StretchHasher(data, FOLDED)
    doc = owners(offsets, start)
    keys = [hashed(start, end)]
    doc_of = [doc]
    for n in _BEGINNINGS:
        long = end - start > n
        keys.append(hashed(start[long], start[long] + n) + np.uint64(n))
        doc_of.append(doc[long])
    bucket = np.concatenate(keys) % np.uint64(BUCKETS)
    both = np.unique(np.concatenate(doc_of) * np.int64(BUCKETS) + bucket.astype(np.int64))
    return both // BUCKETS, both % BUCKETS


@dataclass
class _Linear:
    """A logistic regression on present features and some dense columns."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def __call__(self, doc: np.ndarray, bucket: np.ndarray, dense: np.ndarray) -> np.ndarray:
        total = np.bincount(doc, weights=self.weights[bucket], minlength=len(dense))
        return 1 / (1 + np.exp(-np.clip(total + dense @ self.dense + self.bias, -30, 30)))


def _fit(doc: np.ndarray, bucket: np.ndarray, dense: np.ndarray, truth: np.ndarray) -> _Linear:
    """Gradient descent with a step size of its own for each weight (Adam)."""
    spread = np.bincount(bucket, minlength=BUCKETS)
    share = min(max(truth.mean(), 1e-3), 1 - 1e-3) if len(truth) else 0.5
    excess = np.bincount(bucket, weights=truth[doc], minlength=BUCKETS) - spread * share
    telling = np.abs(excess) >= _LEAST_DEVIATION * np.sqrt(np.maximum(spread, 1) * share * (1 - share))
    used = (telling & (spread >= _LEAST_DOCUMENTS))[bucket]
    names, column = np.unique(bucket[used], return_inverse=True)
    doc, n, width = doc[used], len(truth), len(names)
    w = np.zeros(width + dense.shape[1] + 1)
    w[-1] = np.log((truth.sum() + 1) / (n - truth.sum() + 1))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, _STEPS + 1):
        total = np.bincount(doc, weights=w[:width][column], minlength=n) + dense @ w[width:-1] + w[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - truth) / n
        slope = np.concatenate([np.bincount(column, weights=error[doc], minlength=width),
                                error @ dense, [error.sum()]]) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    weights = np.zeros(BUCKETS)
    weights[names] = w[:width]
    return _Linear(weights, w[width:-1], float(w[-1]))


@dataclass
class ToxicityChain:
    """One model per category in order, and from which probability on it applies."""

    categories: list[str]
    models: list[_Linear] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)


def _best_threshold(probability: np.ndarray, truth: np.ndarray) -> float:
    """The cut with the highest F1 on predictions for unseen documents; ties: the highest cut."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(truth[order])
    score = 2 * right / (np.arange(1, len(truth) + 1) + max(truth.sum(), 1))
    return float(probability[order[score.argmax()]]) if len(truth) else 1.0


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        doc, bucket = _features(batch.column("text"))
        starts = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(bucket.astype(np.int32)))
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), lists], [*names, "buckets"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str],
                 max_documents: int = 8_000) -> ToxicityChain:
    """Train the chain on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id`` and a 0/1 column per category).

    At most ``max_documents`` labels are taken, chosen by a hash of their id, so the
    training data fits the driver at any table size. Labels with nulls, and those
    without a text, teach nothing.
    """
    chosen = (labels.select("doc_id", *[F.col(c).cast("int") for c in categories]).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").drop("doc_id")
    found = rows.mapInArrow(_buckets, ", ".join(f"{c} int" for c in categories) + ", buckets array<int>").toArrow()
    sizes = np.asarray(found["buckets"].combine_chunks().value_lengths(), dtype=np.int32)
    bucket, n = found["buckets"].combine_chunks().flatten().to_numpy(), found.num_rows
    doc, fold = np.repeat(np.arange(n, dtype=np.int32), sizes), np.arange(n) % _FOLDS
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= _LEAST_DOCUMENTS
    doc, bucket = doc[common], bucket[common]
    chain, earlier = ToxicityChain(list(categories)), np.zeros((n, 0))
    for category in categories:
        truth = found[category].to_numpy().astype(float)
        unseen = np.zeros(n)
        for f in range(_FOLDS):
            place = np.cumsum(fold != f) - 1
            train, test = fold[doc] != f, fold[doc] == f
            model = _fit(place[doc[train]], bucket[train], earlier[fold != f], truth[fold != f])
            place = np.cumsum(fold == f) - 1
            unseen[fold == f] = model(place[doc[test]], bucket[test], earlier[fold == f])
        chain.models.append(_fit(doc, bucket, earlier, truth))
        chain.thresholds.append(_best_threshold(unseen, truth))
        earlier = np.column_stack([earlier, unseen])
    return chain


def _score(shared, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain: ToxicityChain = shared.value
        for batch in slices(batches):
            doc, bucket = _features(batch.column("text"))
            scores = np.zeros((batch.num_rows, 0))
            for model in chain.models:
                scores = np.column_stack([scores, model(doc, bucket, scores)])
            made = {f"p_{c}": pa.array(scores[:, i]) for i, c in enumerate(chain.categories)}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], columns)
    return run


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """All columns of ``docs`` and ``p_<category>`` for each category, replacing columns of those names.

    A null text is scored as an empty one; repeated rows get equal scores.
    """
    made = [f"p_{c}" for c in chain.categories]
    schema = StructType([f for f in docs.schema if f.name not in made]
                        + [StructField(c, DoubleType()) for c in made])
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    return docs.select(*schema.names[:-len(made)]).mapInArrow(_score(shared, schema.names), schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents found toxic, with the probability of each category of the chain.

    The ``labels`` table judges general quality and toxicity, so the chain first
    predicts whether a text is of low quality and then whether it is toxic.
    """
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_toxicity(docs, labels, ["low_quality", "toxic"])
    found = score_toxicity(docs.where("doc_id is not null"), chain)
    return found.where(F.col("p_toxic") >= chain.thresholds[-1]).select("doc_id", "p_low_quality", "p_toxic")
