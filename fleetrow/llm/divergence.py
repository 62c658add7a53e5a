"""Measure how far the wording of each source departs from the others of its language.

A language's vocabulary is stored as transducers, each built from a sorted range of its terms.
All texts are then streamed through them, and terms are counted, compared and ranked by their
ordinals alone; terms return only in the result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from fleetrow.llm.stored import store
from fleetrow.llm.terms import LETTERS, terms
from fleetrow.llm.textbytes import documents, slices
from fleetrow.llm.transducer import Transducer
from fleetrow.runtime import new_run_dir

TERMS_PER_TRANSDUCER = 1 << 18
TERMS_PER_PASS = 1 << 21
_BLOCK = 1 << 12
_SOURCES_AT_ONCE = 128


def _documents_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        doc, found = terms(batch.column("text"), LETTERS)
        found, lang = found.dictionary_encode(), batch.column("lang").dictionary_encode()
        size = max(1, len(found.dictionary))
        held = np.unique(doc * size + found.indices.to_numpy())
        key, n = np.unique(lang.indices.to_numpy()[held // size].astype(np.int64) * size + held % size, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(key // size)), found.dictionary.take(pa.array(key % size)).cast(pa.string()), pa.array(n)],
            ["lang", "term", "docs"])


def _transducers(most: int):
    """Transducers of up to ``most`` terms of one language; rows come by language and term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column("lang").to_pylist(), b.column("term").to_pylist()))
        for lang, own in groupby(rows, itemgetter(0)):
            while part := [term for _, term in islice(own, most)]:
                built = Transducer(term.encode() for term in part)
                yield pa.RecordBatch.from_pydict({"lang": [lang], "least": part[:1], "size": [built.size],
                                                  "transducer": [pickle.dumps(built)]})
    return run


def _recount(shared):
    """Occurrences of each ordinal by language and source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[Transducer]] = {}
        for lang, first, transducer in shared.value:
            known.setdefault(lang, []).append(pickle.loads(transducer))
            known[lang][-1].first = first
        for batch in slices(batches):
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)) if lang in known else batch.slice(0, 0)
                doc, found = terms(own.column("text"), LETTERS)
                found, source = found.dictionary_encode(), own.column("source").dictionary_encode()
                for transducer in known.get(lang, ()):
                    ordinal = transducer.ordinals(found.dictionary)[found.indices.to_numpy()] - transducer.first
                    hit = ordinal >= 0
                    key, n = np.unique(source.indices.to_numpy()[doc[hit]] * transducer.size + ordinal[hit], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(key), pa.string()), source.dictionary.take(pa.array(key // transducer.size)),
                         pa.array(key % transducer.size + transducer.first), pa.array(n)],
                        ["lang", "source", "ordinal", "n"])
    return run


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, first, transducer in zip(*(c.to_pylist() for c in batch.columns)):
            built = list(pickle.loads(transducer))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(built), pa.string()),
                                              pa.array(np.arange(first, first + len(built))), pa.array(built, pa.string())],
                                             ["lang", "ordinal", "term"])


def _passes(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """Transducers in lists of a bounded number of terms."""
    part = []
    for row in rows:
        if part and sum(r.size for r in part) + row.size > TERMS_PER_PASS:
            yield part
            part = []
        part.append(row)
    if part:
        yield part


def _sums_of_pairs(rows: pa.Table) -> pa.Table:
    """Each two sources' divergence over one block of ordinals; of two lists of sources, only across."""
    shares = np.repeat(rows["unseen"].to_numpy()[:, None], rows["width"][0].as_py(), axis=1)
    lists = rows["places"].combine_chunks()
    row = np.repeat(np.arange(len(rows)), lists.value_lengths().fill_null(0).to_numpy())
    shares[row, lists.flatten().to_numpy()] = rows["shares"].combine_chunks().flatten().to_numpy()
    part, a, b, value = rows["part"].to_numpy(), [], [], []
    across = rows["low"][0].as_py() != rows["high"][0].as_py()
    for i in range(len(rows)):
        others = np.flatnonzero(part > part[i]) if across else np.arange(i + 1, len(rows))
        apart = shares[i] - shares[others]
        a += [i] * len(others)
        b += others.tolist()
        value += (apart * apart // (shares[i] + shares[others])).sum(axis=1).tolist()
    source = rows["source"].combine_chunks()
    a, b = source.take(pa.array(a, pa.int64())), source.take(pa.array(b, pa.int64()))
    lang = pa.array([rows["lang"][0].as_py()] * len(value) * 2, pa.string())
    return pa.table([lang, pa.chunked_array([a, b], pa.string()), pa.chunked_array([b, a], pa.string()),
                     pa.array(value * 2, pa.int64())], ["lang", "source", "item", "value"])


def _share(n: str, total: str) -> F.Column:
    """A smoothed share in billionths, exact for any counts."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * size)")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source's term shares lie from those of other sources, and the terms it overuses.

    ``docs`` has ``text``, ``lang`` and ``source``, null being taken as empty; other columns are
    ignored and every row is a document. Terms are runs of letters and of characters beyond
    ASCII, A-Z in lower case. A language keeps the terms that ``min_docs`` of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``,
    items are all other sources of the language; the value sums (p - q)^2 / (p + q) over the kept
    terms, with p and q the two sources' shares. In part ``term``, items are the ``top`` terms
    that the source uses more than its language as a whole. Ties go by item in byte order.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = (docs.select("lang", "text").mapInArrow(_documents_per_term, "lang string, term string, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs))
    built = store(kept.select("lang", "term").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
                  .mapInArrow(_transducers(TERMS_PER_TRANSDUCER), "lang string, least string, size long, transducer binary"),
                  f"{folder}/transducers")
    before = Window.partitionBy("lang").orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    places = built.select("lang", "least", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    built = built.drop("size").join(places, ["lang", "least"])

    counts = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    for number, part in enumerate(_passes(built.toLocalIterator())):
        shared = spark.sparkContext.broadcast([(r.lang, r.first, bytes(r.transducer)) for r in part])
        counts = counts.union(store(
            docs.mapInArrow(_recount(shared), "lang string, source string, ordinal long, n long")
            .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), f"{folder}/counts{number}"))
        shared.unpersist()
    groups = store(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(places.groupBy("lang").agg(F.sum("size").alias("size")), "lang", "left").fillna(0, ["total", "size"]),
        f"{folder}/groups")

    # Shares of all terms in blocks of ordinals; long lists of sources are cut, and each two parts meet.
    parts = groups.groupBy("lang").agg(F.ceil(F.count("*") / _SOURCES_AT_ONCE).alias("parts"))
    seen = (counts.join(groups, ["lang", "source"])
            .groupBy("lang", "source", F.expr(f"ordinal div {_BLOCK}").alias("block"))
            .agg(F.collect_list(F.struct((F.col("ordinal") % _BLOCK).alias("place"), _share("n", "total").alias("share"))).alias("seen")))
    blocks = (groups.join(parts, "lang").withColumn("block", F.explode(F.expr(f"sequence(0, greatest(size - 1, 0) div {_BLOCK})")))
              .join(seen, ["lang", "source", "block"], "left")
              .withColumn("part", F.expr("pmod(xxhash64(source), parts)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("lang", "source", "block", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      F.expr(f"least(size - block * {_BLOCK}, {_BLOCK})").alias("width"),
                      F.when(F.col("size") > 0, _share("0", "total")).otherwise(0).alias("unseen"),
                      F.col("seen.place").alias("places"), F.col("seen.share").alias("shares")))
    pairs = (blocks.groupBy("lang", "block", "low", "high")
             .applyInArrow(_sums_of_pairs, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    whole = (counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n_lang"))
             .join(groups.groupBy("lang").agg(F.sum("total").alias("total_lang")), "lang"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    overused = (counts.join(groups, ["lang", "source"]).join(whole, ["lang", "ordinal"])
                .withColumn("p", _share("n", "total")).withColumn("q", _share("n_lang", "total_lang")).where("p > q")
                .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    vocabulary = built.select("lang", "first", "transducer").mapInArrow(_vocabulary, "lang string, ordinal long, term string")
    named = overused.join(vocabulary, ["lang", "ordinal"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.union(named)


def source_wording(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between all sources of each language, and the terms each source overuses."""
    return source_divergence(documents(spark, root))
