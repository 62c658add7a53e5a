"""Find near-duplicate documents: a grouped prefix join on sets of word n-grams.

Two sets of high Jaccard similarity share an n-gram among the few rarest of each, their
prefixes. Documents with equal sets are collapsed first, then those with identical
prefixes and size. Groups that share a prefix n-gram are compared through one of their
documents with a leader per n-gram; only what is still apart after that is expanded and
compared member by member. Since the result is which documents hang together, nothing is
lost by not comparing documents that already do. Parities of the sets travel with their
n-grams and rule out nearly all other pairs, so that few whole sets have to be built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetrow.llm.components import connected_components
from fleetrow.llm.counts import COUNTS, collect_counts, count_rows
from fleetrow.llm.stored import store
from fleetrow.llm.textbytes import FOLDED, StretchHasher, documents, mix, owners, signed, slices, text_bytes
from fleetrow.runtime import new_run_dir

_SKETCH_BITS = 20
_DRAWS = 4
_PARITY_WORDS = 16
_STEPS = 4
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _word_grams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The word n-grams of each text as hashes, in the order of the texts."""
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    word = ~_SPACE[data]
    start = np.flatnonzero(word & (cut[:-1] | np.concatenate([[True], ~word[:-1]])))
    end = np.flatnonzero(word & (cut[1:] | np.concatenate([~word[1:], [True]]))) + 1
    doc, words = owners(offsets, start), StretchHasher(data, FOLDED)(start, end)
    total, size = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for j in range(min(width, len(words))):
        same = np.flatnonzero(doc[j:] == doc[:len(doc) - j])
        total[same] += words[same + j] * np.uint64(2 * 0x3C6EF372FE94F82B * (j + 1) + 1 & (1 << 64) - 1)
        size[same] += np.uint64(1)
    first = np.ones(len(doc), bool)
    first[1:] = doc[1:] != doc[:-1]
    whole = (size == width) | first  # a short text is one n-gram of all its words
    return doc[whole], mix(total[whole] + size[whole])


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as hashes, sorted by text and hash."""
    doc, shingle = _word_grams(texts, width)
    order = np.argsort(shingle)
    # numbers of 16 bits are sorted in linear time
    order = order[np.argsort(doc[order].astype(np.uint16 if len(texts) <= 1 << 16 else np.int64), kind="stable")]
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return doc[new], shingle[new]


def _place(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)


def _frequencies(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SKETCH_BITS, np.int64)
        for batch in slices(batches):
            total += np.bincount(_place(_word_grams(batch.column("text"), width)[1]), minlength=len(total))
        yield from count_rows({"": total})
    return run


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(signed(values)))


def _parities(doc: np.ndarray, shingle: np.ndarray, rows: int) -> pa.ListArray:
    """Per text, whether an odd number of its n-grams falls on each of some bits.

    Two sets differ in at least as many n-grams as their parities differ in bits.
    """
    bits = 64 * _PARITY_WORDS
    odd = np.bincount(doc * bits + (shingle % np.uint64(bits)).astype(np.int64), minlength=rows * bits) % 2 == 1
    words = np.packbits(odd).view(np.uint64)
    return _lists(words, np.full(rows, _PARITY_WORDS))


def _prefixes(shared, width: int, percent: int):
    """Per text: size, two digests and the parities of its set, and its rarest n-grams in the common order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in slices(batches):
            doc, shingle = _shingles(batch.column("text"), width)
            n = np.bincount(doc, minlength=batch.num_rows)
            ends = np.concatenate([[0], np.cumsum(n)])
            digests = []
            for salt in (1, 2):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle + np.uint64(salt)))])
                digests.append(pa.array(signed(sums[ends[1:]] - sums[ends[:-1]])))
            order = np.argsort(doc << 32 | frequency[_place(shingle)].astype(np.int64), kind="stable")
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            rank = np.arange(len(doc)) - ends[doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *digests, _parities(doc, shingle, batch.num_rows),
                 _lists(shingle[order][rank < length[doc]], length)],
                ["doc_id", "n", "key", "key2", "parities", "prefix"])
    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, shingle = _shingles(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(shingle, np.bincount(doc, minlength=batch.num_rows))],
                ["doc_id", "grams"])
    return run


def _places_allow(percent: int) -> F.Column:
    """Sizes n and m of two sets, and the places of the first n-gram they share, still allow the similarity."""
    return F.expr(f"""
        100 * least(m, n) >= {percent} * greatest(m, n)
        and least(m - at_m, n - at) * {100 + percent} >= {percent} * (m + n)""")


def _parities_allow(percent: int) -> F.Column:
    """Sizes and parities of two sets still allow the similarity."""
    apart = " + ".join(f"bit_count(parities[{i}] ^ parities_m[{i}])" for i in range(_PARITY_WORDS))
    return F.expr(f"({apart}) * {100 + percent} <= {100 - percent} * (m + n)")


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """Those pairs (``a``, ``b``) whose whole sets are similar enough; only sets of documents in a pair are built."""
    pairs = store(pairs.distinct(), f"{path}/pairs")
    wanted = store(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id"), f"{path}/wanted")
    sets = store(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_whole_sets(width), "doc_id long, grams array<long>")
                 .dropDuplicates(["doc_id"]), f"{path}/sets")
    one, two = (sets.select(F.col("doc_id").alias(c), F.col("grams").alias(f"grams_{c}")) for c in ("a", "b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b")) * (100 + percent)
    return store(pairs.join(one, "a").join(two, "b")
                 .where(shared >= percent * (F.size("grams_a") + F.size("grams_b"))).select("a", "b"), f"{path}/links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents that chains of similar pairs hold together.

    A document's set holds its distinct n-grams of ``width`` words (A-Z in lower case, split
    at white space); a shorter text is one n-gram, a text without words has none and is
    linked with nothing. Two documents are linked if their sets' Jaccard similarity is at
    least ``percent`` / 100. Sets are compared by 64-bit hashes.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the
    class. A repeated row is repeated in the result. Rows without ``doc_id`` are left out.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "jaccard")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    frequency = collect_counts(docs.select("text").mapInArrow(_frequencies(width), COUNTS), 1 << _SKETCH_BITS)
    shared = spark.sparkContext.broadcast(frequency.get("", np.zeros(1 << _SKETCH_BITS, np.int64)).astype(np.uint32))
    every = store(docs.mapInArrow(_prefixes(shared, width, percent),
                                  "doc_id long, n long, key long, key2 long, parities array<long>, prefix array<long>"),
                  f"{folder}/every")

    # Equal sets become one, then equal sizes and prefixes one group, headed by its smallest id.
    distinct = store(every.where("n > 0").groupBy("key", "key2", "n").agg(
        F.min("doc_id").alias("id"), F.first("parities").alias("parities"), F.first("prefix").alias("prefix")),
        f"{folder}/distinct")
    grouped = distinct.select("id", F.xxhash64("n", "prefix").alias("group"))
    heads = grouped.groupBy("group").agg(F.min("id").alias("head"), F.count("*").alias("members")).where("members > 1")
    members = store(grouped.join(heads, "group").where("id <> head").select("id", "head"), f"{folder}/members")

    # Prefix n-grams that several sets of like size have. Similar sets are at most _STEPS steps of size apart.
    step = math.log(100 / percent) / _STEPS * (1 + 1e-9) if percent < 100 else None
    size = F.floor(F.log(F.col("n").cast("double")) / step) if step else F.col("n") * 2 * _STEPS
    entries = distinct.select("id", "n", F.posexplode("prefix").alias("at", "gram")).withColumn("size", size)
    common = entries.groupBy("gram").agg(F.count("*").alias("held"), (F.max("size") - F.min("size")).alias("apart")) \
        .where(f"held > 2 or held = 2 and apart <= {_STEPS}").select("gram")
    entries = store(entries.join(common, "gram").withColumn("band", F.expr(f"size div {_STEPS}")), f"{folder}/common")
    by_gram = Window.partitionBy("gram")
    # A gram has few sizes, so these windows stay small. Two sets of a band that alone share a gram meet below.
    alike = (entries.groupBy("gram", "band", "size").agg(F.count("*").alias("held"))
             .withColumn("near", F.sum("held").over(by_gram.orderBy("size").rangeBetween(-_STEPS, _STEPS)))
             .withColumn("beside", F.sum("held").over(Window.partitionBy("gram", "band")))
             .where("near > 1").select("gram", "size", F.expr("near = 2 and beside = 2").alias("settled")))
    entries = store(entries.join(alike, ["gram", "size"]).drop("size"), f"{folder}/entries")

    # Every group is compared with leaders: one set for each n-gram and size class, drawn so that
    # the same few sets lead all n-grams of a large class. Most pairs come from many n-grams, so
    # parities join them once, after that.
    groups = entries.join(members, "id", "left_anti")
    leaders = groups.groupBy("gram", "band").agg(F.min(F.struct(
        F.xxhash64("id", F.expr(f"pmod(gram, {_DRAWS})")).alias("draw"), F.col("id").alias("b"), F.col("n").alias("m"),
        F.col("at").alias("at_m"))).alias("leader"))
    pairs = store(groups.join(leaders.select("gram", "band", "leader.*"), ["gram", "band"]).where("id <> b")
                  .where(_places_allow(percent)).select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"))
                  .distinct(), f"{folder}/led")
    one = distinct.select(F.col("id").alias("a"), "n", "parities")
    two = distinct.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("parities").alias("parities_m"))
    pairs = pairs.join(one, "a").join(two, "b").where(_parities_allow(percent)).select("a", "b")
    links = _similar(docs, pairs.union(members), width, percent, f"{folder}/leaders")

    # Only what still shares an n-gram across classes is expanded and compared in full: all sets
    # outside an n-gram's largest class with all the others.
    placed = store(entries.where("not settled").join(connected_components(links), "id", "left")
                   .select("gram", "id", "n", "at", F.coalesce("component", "id").alias("class")), f"{folder}/placed")
    largest = (placed.groupBy("gram", "class").agg(F.count("*").alias("size")).groupBy("gram")
               .agg(F.max_by("class", F.struct("size", "class")).alias("largest"), F.count("*").alias("classes"))
               .where("classes > 1").drop("classes"))
    placed = placed.join(largest, "gram").join(distinct.select("id", "parities"), "id")
    minor = placed.where("class <> largest").select(
        "gram", F.col("id").alias("b"), F.col("n").alias("m"), F.col("at").alias("at_m"),
        F.col("parities").alias("parities_m"), F.col("class").alias("other"))
    pairs = (placed.join(minor, "gram").where("class <> other and (class = largest or id > b)")
             .where(_places_allow(percent) & _parities_allow(percent))
             .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")))
    links = links.union(_similar(docs, pairs, width, percent, f"{folder}/rest"))

    classes = (distinct.select("key", "key2", "id").join(connected_components(links), "id", "left")
               .select("key", "key2", F.coalesce("component", "id").alias("component")))
    return (every.select("doc_id", "n", "key", "key2").join(classes, ["key", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: sets of three-word n-grams, nine tenths alike."""
    return near_duplicates(documents(spark, root), width=3, percent=90)
