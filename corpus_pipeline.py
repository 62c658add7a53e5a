"""Turn a table of raw documents into packed training windows.

Every stage takes the documents that the one before it kept and returns a table of
the same columns; the last returns the pieces of the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetrow.llm.decontaminate import find_benchmark_items
from fleetrow.llm.jaccard_join import near_duplicates
from fleetrow.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from fleetrow.llm.line_dedup import drop_repeated_lines
from fleetrow.llm.packing import default_tokenizer, pack_mixture
from fleetrow.runtime import new_run_dir


def _with_own_columns(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` by an operator, and all others in ``_own``, where no result can replace them."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used], F.lit(0).alias("_")).alias("_own"))


def _as_before(made: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return made.select(*[F.col(c) if c in used else F.col("_own").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that ``lang`` names.

    These are texts without letters, null and empty ones among them, and those that no
    language is likelier than not for. Repeated rows are judged alike.
    """
    found = predict_languages(_with_own_columns(docs, "text"), fit_languages(docs))
    return _as_before(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)), docs, "text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least three documents hold from all but one of them.

    A null text becomes an empty one; rows without ``doc_id`` are dropped.
    """
    found = _as_before(drop_repeated_lines(_with_own_columns(docs, "doc_id", "text")), docs, "doc_id", "text")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates.

    Texts without words are in no class and stay. Of rows that repeat a ``doc_id`` one stays.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id"]).join(first.hint("merge"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table of 40 characters or more.

    Shorter items are common phrases too often to accuse a document.
    """
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = found.where("item_chars >= 40").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows of 4096 tokens that all have the sources' mixture.

    A document without text is its end-of-text token alone.
    """
    return pack_mixture(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each one's result is stored."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
