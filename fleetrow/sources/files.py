"""Folder trees of text files read and written as DataFrames.

A tree is read with Spark's binary-file reader, one row per file, so the
files are spread over tasks like any other input. Files are written back
from the executors, each task writing its own rows through ``pyarrow.fs``
(local disks, object stores and shared mounts alike); nothing passes
through the driver.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT_FOLDER = "_layouts"


def case_blind_glob(suffix: str) -> str:
    """A file-name glob matching ``*<suffix>`` in any letter case (.html -> *.[hH][tT][mM][lL])."""
    parts = [f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix]
    return "*" + "".join(parts)


def read_text_tree(spark: SparkSession, root: str, suffix: str = ".html",
                   skip_folder: str = LAYOUT_FOLDER) -> DataFrame:
    """One row per file below ``root`` whose name ends in ``suffix`` (any case).

    Columns: ``path`` relative to ``root`` with '/' separators and ``text``.
    Files with a folder named ``skip_folder`` on their path are left out.
    Spark's file listing also treats names starting with '_' or '.' as
    hidden and never lists them.
    """
    base = root.rstrip("/")
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
          .option("pathGlobFilter", case_blind_glob(suffix)).load(base))
    # Paths come as URIs (file:/..., s3a://...); cut everything up to the root.
    rel = F.regexp_extract("path", "^.*?" + _root_pattern(base) + "/(.*)$", 1).alias("path")
    out = df.select(rel, F.decode("content", "UTF-8").alias("text"))
    # Spark lists empty files but reads none of them, so their rows come from the listing.
    listed = spark.createDataFrame([(unquote(p),) for p in df.inputFiles()], "path string").select(rel)
    out = out.union(listed.join(df.select(rel), "path", "left_anti").select("path", F.lit("")))
    return out.where(~F.concat(F.lit("/"), F.col("path")).contains(f"/{skip_folder}/"))


def _root_pattern(base: str) -> str:
    path = base.split("://", 1)[-1]
    if path.startswith("file:"):
        path = path[len("file:"):]
    return "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in path)


def write_text_files(df: DataFrame, root: str, path_col: str = "path",
                     text_col: str = "text") -> DataFrame:
    """Write each row's text to ``<root>/<path>`` (UTF-8) and return (path, bytes written).

    A file is written under a hidden name and then moved, so that a stopped task leaves the
    old file whole.

    The writes run inside the tasks that hold the rows; the returned
    DataFrame must be acted on (counted or stored) for them to happen.
    """
    base = root.rstrip("/")

    def write_partition(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        if base.startswith("file:"):
            fs, prefix = pafs.LocalFileSystem(), "/" + base[len("file:"):].lstrip("/")
        elif "://" in base:
            fs, prefix = pafs.FileSystem.from_uri(base)
        else:
            fs, prefix = pafs.LocalFileSystem(), base
        for pdf in batches:
            sizes = []
            for rel, text in zip(pdf[path_col], pdf[text_col]):
                target = f"{prefix}/{rel}"
                folder, name = target.rsplit("/", 1)
                fs.create_dir(folder, recursive=True)
                data = (text or "").encode("utf-8")
                hidden = f"{folder}/.{name}.{uuid.uuid4().hex[:8]}"
                with fs.open_output_stream(hidden) as out:
                    out.write(data)
                fs.move(hidden, target)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf[path_col], "bytes_written": sizes})

    return df.select(path_col, text_col).mapInPandas(
        write_partition, "path string, bytes_written bigint")
