"""Column helpers at the edges of their types, and trees with empty files."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetrow.functions.columns import bucket_of, null_default
from fleetrow.plans.markup import restyle_tree
from fleetrow.sources.files import read_text_tree


def test_defaults_keep_the_type_and_buckets_take_the_smallest_int(spark):
    rows = spark.createDataFrame([(-2**31, 7), (5, None), (None, 1)], "x int, y smallint")
    found = rows.select(bucket_of("x", 10).alias("bucket"), null_default("y", 300, "smallint").alias("y"))
    assert found.schema["y"].dataType.simpleString() == "smallint"
    assert [tuple(r) for r in found.collect()] == [(8, 7), (5, 300), (None, 1)]


def test_empty_files_have_rows_and_files_are_replaced_whole(spark, tmp_path):
    texts = {"a/one.html": "<style>x</style>", "a/empty page.HTML": "", "b.html": "plain", "_layouts/l.html": "<style></style>"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    found = {r.path: r.changed for r in restyle_tree(spark, str(tmp_path)).collect()}
    assert found == {"a/one.html": True, "a/empty page.HTML": False, "b.html": False}
    after = {r.path: r.text for r in read_text_tree(spark, str(tmp_path)).collect()}
    assert after.keys() == found.keys() and "margin" in after["a/one.html"] and after["b.html"] == "plain"
    assert not [p for p in tmp_path.rglob(".*") if not p.name.endswith(".crc")]
    assert restyle_tree(spark, str(tmp_path)).where(F.col("changed")).isEmpty()
