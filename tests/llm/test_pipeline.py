"""Each stage of the corpus pipeline on a small table of made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_operators import sentence

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, "
          "n_lines string, n_dropped string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    item, line = sentence(rng, 20), "This very line stands in many texts."
    texts = {i: sentence(rng, rng.randint(20, 60)) for i in range(40)}
    texts |= {40 + i: f"{sentence(rng)}\n{line}" for i in range(4)}
    texts |= {50: texts[3], 51: texts[4] + " x", 52: f"{sentence(rng)} {item} {sentence(rng)}", 53: None, 54: "",
              55: "12 - 3", 56: sentence(rng, 8000)}
    rows = [(i, t, "aa", f"s{i % 3}", len(t or ""), "s", "p", "l", "d") for i, t in texts.items()]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, texts[7][:12])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("name, gone", [("language", {53, 54, 55}), ("lines", set()), ("near duplicates", {50, 51}),
                                        ("benchmark leaks", {52}), ("packing", set())])
def test_stage(spark, folder, name, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = dict(pipeline.STAGES)[name]
    kept = stage(spark, docs, folder)
    before = {r.doc_id: r for r in docs.collect()}
    found = kept.collect()
    assert {r.doc_id for r in found} == before.keys() - gone
    if name != "packing":
        assert kept.columns == docs.columns
        for r in found:
            assert r[2:4] == before[r.doc_id][2:4] and r[5:] == before[r.doc_id][5:]
            if name != "lines":
                assert r.text == before[r.doc_id].text
        if name == "lines":
            assert [r.doc_id for r in found if r.text and "very line" in r.text] == [43]
            assert all(r.n_chars == len(r.text) for r in found)
    assert stage(spark, docs.limit(0), folder).count() == 0
