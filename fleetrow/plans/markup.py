"""Marked-block rewrites of stored web pages and of HTML file trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrow.functions.columns import regex_literal
from fleetrow.functions.columns import replace_marked_block as replace_block
from fleetrow.plans.common import load
from fleetrow.runtime import new_run_dir
from fleetrow.sources.files import read_text_tree, write_text_files

# Default markers and body lines of the style block.
DEFAULT_START = "<style>"
DEFAULT_END = "</style>"
DEFAULT_BODY = ("p { margin: 0 }", "h1 { color: #222 }")


def restyled(df: DataFrame, text_col: str, start: str, end: str,
             body: Sequence[str]) -> DataFrame:
    """Add ``new_text`` and ``changed`` (new text differs from the old, nulls equal)."""
    new = replace_block(text_col, start, end, list(body))
    return df.withColumn("new_text", new) \
        .withColumn("changed", ~F.col("new_text").eqNullSafe(F.col(text_col)))


def replace_marked_block(spark: SparkSession, root: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, body: Sequence[str] = DEFAULT_BODY) -> DataFrame:
    """Every stored page with its marked block replaced, and whether it changed."""
    pages = load(spark, root, "pages")
    return restyled(pages, "html", start, end, body).select(
        "page_id", F.col("new_text").alias("html"), "changed")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def marked_block_sql(text_expr: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     body: Sequence[str] = DEFAULT_BODY) -> str:
    """DuckDB expression for the same replacement, for checking the job."""
    pattern = "(?is)" + regex_literal(start) + ".*?" + regex_literal(end)
    lines = " || chr(13) || chr(10) || ".join(_sql_literal("        " + b) for b in body)
    repl = (f"{_sql_literal(start)} || chr(10) || {lines} || chr(10) || "
            f"{_sql_literal('    ' + end)}")
    return f"regexp_replace({text_expr}, {_sql_literal(pattern)}, {repl}, 'g')"


REPLACE_MARKED_BLOCK_SQL = f"""
SELECT page_id, {marked_block_sql('html')} AS html,
       {marked_block_sql('html')} IS DISTINCT FROM html AS changed
FROM pages
"""


def restyle_tree(spark: SparkSession, tree_root: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END, body: Sequence[str] = DEFAULT_BODY) -> DataFrame:
    """Rewrite the marked block of every HTML file below ``tree_root``, skipping layouts.

    The result (path, changed, html) is stored first, so it records what the
    files held before the write; then only changed files are written back,
    by the tasks holding them. A second run finds nothing to change and
    writes nothing.
    """
    files = read_text_tree(spark, tree_root)
    result = restyled(files, "text", start, end, body).select(
        "path", "changed", F.col("new_text").alias("html"))
    stored = f"{new_run_dir(spark, 'restyle_tree')}/result"
    result.write.parquet(stored)
    out = spark.read.parquet(stored)
    write_text_files(out.where("changed"), tree_root, text_col="html") \
        .write.mode("errorifexists").parquet(f"{stored}_written")
    return out
