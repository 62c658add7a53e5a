"""Keep documents that a language model of trusted text finds ordinary.

The model is an interpolated modified Kneser-Ney model over the bytes of the text.
All its counts for a byte belong to n-grams with the same byte before it, so the
counts fall into shards by that byte: each shard has everything it takes to score
its own positions, and the shards' sums add up to a document's perplexity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetrow.llm.textbytes import documents, slices, text_bytes
from fleetrow.runtime import new_run_dir

ORDER = 5
GRAMS_PER_PASS = 4_000_000
STRETCH_WORDS = 1000
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, the text it is in and the last ORDER bytes as one number; zeros precede a text."""
    data, offsets = text_bytes(texts)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded = np.zeros(len(data) + (ORDER - 1) * (len(offsets) - 1), np.int64)
    place = np.arange(len(data)) + (ORDER - 1) * (doc + 1)
    padded[place] = _LOWER[data]
    gram = np.zeros(len(data), np.int64)
    for back in range(ORDER - 1, -1, -1):
        gram = gram << 8 | padded[place - back]
    return doc, gram


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in slices(batches):
        new, n = np.unique(_grams(batch.column("text"))[1], return_counts=True)
        both, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
        grams, counts = both, np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        if len(grams) > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])
            grams, counts = grams[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])


def _discounts(levels: list[DataFrame]) -> np.ndarray:
    """What to take off a count of 1, 2 and 3 or more, per order."""
    found = []
    for level in levels:
        times = dict(level.where("n <= 4").groupBy("n").count().collect())
        one, two, three, four = (times.get(i, 0) for i in (1, 2, 3, 4))
        if one and two and three:
            y = one / (one + 2 * two)
            off = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
            found.append([0.0, *np.clip(off, 0.05, [1, 2, 3])])
        else:  # too little text to estimate them
            found.append([0.0, 0.5, 0.75, 0.9])
    return np.array(found)


class _Shard:
    """The counts of all orders for the positions after some bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, single: np.ndarray, discounts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        self.before = np.zeros(256, bool)
        self.before[np.unique(grams >> 8 & 255)] = True
        off = discounts[0][np.minimum(single, 3)]
        self.single = (single - off + off.sum() / 256) / max(single.sum(), 1)  # with a share for unseen bytes
        self.levels = []
        for k in range(ORDER, 1, -1):
            off = discounts[k - 1][np.minimum(counts, 3)]
            context, place = np.unique(grams >> 8, return_inverse=True)
            total = np.bincount(place, counts)
            self.levels.append((grams, (counts - off) / total[place], context, np.bincount(place, off) / total))
            grams, counts = np.unique(grams & (1 << 8 * (k - 1)) - 1, return_counts=True)
        self.levels.reverse()

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], other)

    def probability(self, grams: np.ndarray) -> np.ndarray:
        p = self.single[grams & 255]
        for k, (keys, own, context, left) in enumerate(self.levels, start=2):
            gram = grams & (1 << 8 * k) - 1
            p = self._find(keys, own, gram, 0.0) + self._find(context, left, gram >> 8, 1.0) * p
        return p


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: _Shard = shared.value
        for batch in slices(batches):
            doc, gram = _grams(batch.column("text"))
            own = shard.before[gram >> 8 & 255]
            doc, gram = doc[own], gram[own]
            different, place = np.unique(gram, return_inverse=True)
            bits = -np.log(shard.probability(different))[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(doc, bits, batch.num_rows)),
                 pa.array(np.bincount(doc, minlength=batch.num_rows))], ["doc_id", "surprise", "n"])
    return run


def perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id`` and ``perplexity`` per byte of all ``docs`` under a model of all ``trusted`` texts.

    A-Z counts as a-z. Scoring makes one pass over ``docs`` for every ``GRAMS_PER_PASS``
    n-grams of the model. Texts that are null or empty, and all texts if no trusted text
    exists, have a null perplexity. Repeated rows are scored as one text. Rows without
    ``doc_id`` are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    path = f"{new_run_dir(spark, 'perplexity')}/grams"
    (trusted.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
     .write.parquet(path))
    levels = [spark.read.parquet(path)]
    for k in range(ORDER - 1, 0, -1):  # shorter n-grams count in how many longer ones they end
        levels.append(levels[-1].groupBy((F.col("gram").bitwiseAND((1 << 8 * k) - 1)).alias("gram"))
                      .agg(F.count("*").alias("n")))
    discounts = _discounts(levels[::-1])
    single = np.zeros(256, np.int64)
    for gram, n in levels[-1].collect():
        single[gram] = n
    before = F.shiftright("gram", 8).bitwiseAND(255)
    shards, held = [[]], 0
    for byte, n in levels[0].groupBy(before).count().orderBy("count", ascending=False).collect():
        if shards[-1] and held + n > GRAMS_PER_PASS:
            shards.append([])
            held = 0
        shards[-1].append(byte)
        held += n
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.lit(0.0).alias("surprise"), F.lit(0).cast("long").alias("n"))
    for shard in shards if shards[0] else []:
        part = levels[0].where(before.isin(shard)).toArrow()
        counts = _Shard(part["gram"].to_numpy(), part["n"].to_numpy(), single, discounts)
        part = docs.mapInArrow(_score(spark.sparkContext.broadcast(counts)), f"doc_id {kind}, surprise double, n long")
        scored = part if len(shards) == 1 else scored.union(part)
    total = scored.groupBy("doc_id").agg(F.sum("surprise").alias("surprise"), F.sum("n").alias("n"))
    return total.select("doc_id", F.when(F.col("n") > 0, F.exp(F.col("surprise") / F.col("n"))).alias("perplexity"))


def _variety(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of word pairs that are new in their stretch of the text, so that length does not lower it."""
    for batch in slices(batches):
        found = []
        for text in batch.column("text").to_pylist():
            words = (text or "").lower().split()
            pairs = list(zip(words, words[1:]))
            new = sum(len(set(pairs[i:i + STRETCH_WORDS])) for i in range(0, len(pairs), STRETCH_WORDS))
            found.append(new / len(pairs) if pairs else 1.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), pa.array(found, pa.float64())],
            ["doc_id", "lang", "variety"])


def ordinary_documents(spark: SparkSession, root: str, tail: float = 0.002) -> DataFrame:
    """Documents whose perplexity and variety of words are usual for good text of their language.

    Documents that the ``labels`` table calls good are the trusted text. The model learns
    from two thirds of them; the others show what it makes of good text it has not seen. In
    each language, a document stays if its perplexity is at most their 1 - ``tail`` quantile
    and at least the ``tail`` quantile of all trusted documents: gibberish lies above that
    range. A word repeated over and over can have an ordinary perplexity per byte, so the
    share of different word pairs must reach the trusted documents' ``tail`` quantile too.
    Languages without trusted text keep all documents. The quantiles are exact, over values
    rounded to a thousandth (of the logarithm of the perplexity) and a ten-thousandth (of the
    variety), which bounds how many different ones there are.
    """
    docs = documents(spark, root).where("doc_id is not null")
    good = (spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id").distinct()
            .withColumn("unseen", F.crc32(F.col("doc_id").cast("string")) % 3 == 0))
    run = new_run_dir(spark, "perplexity")
    scores = perplexity(docs, docs.join(good.where("not unseen").hint("merge"), "doc_id", "left_semi"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
     .mapInArrow(_variety, f"doc_id {kind}, lang string, variety double")
     .groupBy("doc_id").agg(F.min("lang").alias("lang"), F.min("variety").alias("variety"))
     .join(scores, "doc_id").join(good, "doc_id", "left")
     .withColumn("level", F.round(F.log("perplexity"), 3)).withColumn("variety", F.round("variety", 4))
     .write.parquet(f"{run}/scores"))
    scores = spark.read.parquet(f"{run}/scores")
    (scores.where("unseen is not null").groupBy("lang").agg(
        F.percentile("level", F.lit(tail)).alias("least"),
        F.percentile("variety", F.lit(tail)).alias("least_variety"),
        F.percentile(F.when(F.col("unseen"), F.col("level")), F.lit(1 - tail)).alias("most"))
     .write.parquet(f"{run}/usual"))
    # Written first, so that Spark knows its size when it chooses the join.
    return (scores.join(spark.read.parquet(f"{run}/usual"), "lang", "left").where(
        "level is not null and (least is null or level >= least) and (most is null or level <= most) "
        "and variety >= coalesce(least_variety, 0)")
        .select("doc_id", "lang", "perplexity"))
