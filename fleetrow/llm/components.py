"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetrow.llm.stored import store
from fleetrow.runtime import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of everything that ``links`` (``a``, ``b``) joins.

    Every node hands its larger neighbours to its smallest one, then its smaller ones,
    until all point at the smallest id they can reach. Each round is written to the
    shared folder, so lineage stays short, and no node's neighbours are ever gathered.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        links = store(links, f"{run}/{step}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, step = now, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        links = (up.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                            .alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).where("a <> b").distinct())
