"""Each operator on small tables against a plain Python version of its rule.

The texts are made up for these tests; their odd characters and repetitions are deliberate.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetrow.llm import (decontaminate, jaccard_join, language_id, license_templates, licenses, line_dedup,
                          neighbours, packing, perplexity, repeated_passages, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, score string"
STEMS = "ar bel cor dun est fal gor hin ost pul ral sen tur vor wex yam".split()


def sentence(rng, words=30):
    return " ".join("".join(rng.choices(STEMS, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared, passage = "This very line stands in many texts.", sentence(rng, 40)
    found = []
    for i in range(120):
        text = sentence(rng, rng.randint(1, 80))
        if i % 4 == 0:
            text += f"\n \t{shared.upper() if i % 8 else shared} \n" + sentence(rng, 5)
        if i % 5 == 0:
            text = f"{text} {passage} é{i}"
        found.append((i, text))
    found += [(200 + i, t.replace("ar", "AR", 1)) for i, t in found[:20]]
    found += [(230 + i, t + " x") for i, t in found[20:50]]
    found += [(300, None), (301, ""), (302, " \n\n "), (303, "one"), (304, "one two"), (305, "Σας 3×4 don't <|x"),
              (306, sentence(rng, 20_000)), (307, "\n".join([shared] * 3))]
    return [(i, t, "aa" if i % 3 else "bb", f"s{i % 3}" if i % 7 else None, "x", None) for i, t in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shared_lines_stay_in_the_last_document_only(docs, rows, empty):
    keys = {i: [fold(x.strip(" \t\n\x0b\x0c\r")) for x in (t or "").split("\n")] for i, t, *_ in rows}
    holders = Counter(k for ks in keys.values() for k in set(ks) if len(k) >= 20)
    last = {k: i for i, ks in sorted(keys.items()) for k in ks}
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (dict((i, t) for i, t, *_ in rows)[r.doc_id] or "").split("\n")
        kept = [x for x, k in zip(lines, keys[r.doc_id]) if holders[k] < 3 or last[k] == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_duplicate_classes_equal_all_pairs(spark, docs, rows, empty, width, percent):
    rng = random.Random(7)
    base = sentence(rng, 200).split()
    near = [(1000 + i, base.copy()) for i in range(60)]  # copies on both sides of the threshold
    for i, words in near:
        for k in rng.sample(range(200), rng.randint(1, 8)):
            words[k] = f"w{rng.randint(0, 3)}"
    near = [(i, " ".join(words)) for i, words in near]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    sets = {}
    for i, text, *_ in rows + near:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((component[a], component[b]))[::-1]
                component = {i: new if c == old else c for i, c in component.items()}
    found = jaccard_join.near_duplicates(docs, width, percent).collect()
    assert {tuple(r) for r in found} == {(i, len(s), component[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("entries", [10_000, 2])
def test_repeated_passages_equal_a_dictionary_of_all_stretches(docs, rows, empty, entries, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ENTRIES_PER_PART", entries)
    texts, seen = {i: (t or "").encode() for i, t, *_ in sorted(rows)}, {}
    for i, b in texts.items():
        for s in range(len(b) - 49):
            seen.setdefault(b[s:s + 50], i)
    for r in repeated_passages.remove_repeated_passages(docs).collect():
        b = texts[r.doc_id]
        gone = bytearray(len(b))
        for s in range(len(b) - 49):
            if seen[b[s:s + 50]] < r.doc_id:
                gone[s:s + 50] = b"\1" * 50
        assert bytes(r.kept) == bytes(x for x, y in zip(b, gone) if not y)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), sum(gone), len(re.findall(b"\1+", gone)))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_rows_that_repeat_an_id_lose_their_own_repeats(spark):
    rng = random.Random(3)
    first, other = sentence(rng, 20), sentence(rng, 20)
    made = [(1, first), (2, other + first), (2, "so " + first), (2, "so " + first), (3, other)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(made, "doc_id long, text string"))
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found.collect()) == [
        (1, first), (2, other), (2, "so "), (2, "so "), (3, "")]


def test_packed_pieces_join_to_the_tokenizers_ids(docs, rows, empty):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_mixture(docs, path, window=256).collect()
    by_doc, by_window = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + p.ids
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(by_doc[i], "<u4").tolist() == ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_window.get(p.sequence_id, 0)
        by_window[p.sequence_id] = p.offset + p.length
    assert all(n == 256 for w, n in by_window.items() if w < max(by_window))
    assert packing.pack_mixture(empty, path).count() == 0


def test_closest_is_the_least_edit_distance():
    rng = random.Random(1)
    for _ in range(100):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (80, 100))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
            row = new
        assert decontaminate.closest(item, text) == min(row)


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    rng = random.Random(9)
    item = sentence(rng, 25)
    near = item[:30] + "zz" + item[31:90] + item[91:]
    more = spark.createDataFrame([(900, f"so {near}, then", None, None, None, None),
                                  (901, item.upper(), None, None, None, None)], SCHEMA)
    more = more.union(spark.createDataFrame([(902, "What is Shortest?", None, None, None, None),
                                             (903, "what is shortestway", None, None, None, None)], SCHEMA))
    items = spark.createDataFrame([(1, item), (2, None), (3, "what is shortest"), (4, " ?"), (None, item)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.distance, r.item_chars) for r in
             decontaminate.find_benchmark_items(docs.union(more), items).collect()}
    assert found == {(900, 1): (3, len(item)), (901, 1): (0, len(item)), (902, 3): (0, 16)}
    assert decontaminate.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark, empty):
    rng = random.Random(3)
    texts = {"xx": lambda: sentence(rng), "yy": lambda: sentence(rng).translate(str.maketrans("aeourl", "иоуеяж"))}
    data = [(i, texts[lang](), lang) for i in range(80) for lang in texts]
    model = language_id.fit_languages(spark.createDataFrame(data[:100], "doc_id long, text string, lang string"))
    test = spark.createDataFrame(data[100:] + [(1, None, "und"), (2, "12 !", "und")], "doc_id long, text string, lang string")
    for r in language_id.predict_languages(test, model).collect():
        assert r.lang_pred == r.lang and (r.score > 0.9 or r.lang == "und")
    nothing = language_id.predict_languages(test, language_id.fit_languages(empty))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((12, 16))[rng.integers(0, 12, 600)] + 0.3 * rng.standard_normal((600, 16))).astype("f4")
    x[100:140] = x[0]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16),
                                                         (703, [None] * 16), (800, [1.0]), (-50, [1.0])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>").repartition(4)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        own = {r.vec_id: r.score for r in found if r.query_id == q}
        hits += len(own.keys() & set(best))
        assert all(own[i] == pytest.approx(distance[i], abs=1e-12) for i in own)
    assert hits >= 0.9 * 120 and {r.query_id for r in found} == set(range(0, 600, 50))


def test_license_notices(spark, empty):
    data = [(1, "Some text.\nLicensed under the Apache License, Version 2.0\nmore"), (2, "license to fish"), (3, None)]
    found = licenses.find_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.similarity) for r in found] == [(1, "Apache-2.0", 1.0)]
    assert licenses.find_licenses(empty).count() == 0


def test_license_notices_inside_longer_texts(spark):
    def longest(name):
        return max((t for n, t in license_templates.TEMPLATES if n == name), key=len)

    rng = random.Random(2)
    header = "/*\n * Copyright (c) 2020 A. Writer\n *\n * " + re.sub(r"\s+", " ", longest("MIT")).replace(". ", ".\n * ")
    texts = {
        "MIT": [f"{sentence(rng)}. Released under the MIT License. {sentence(rng)}.", f"{header}\n */\n{sentence(rng, 300)}"],
        "BSD-2-Clause": [f"Copyright (c) 2020, A. Writer\nAll rights reserved.\n\n{longest('BSD-2-Clause')}"],
    }
    data = [(name, text) for name, found in texts.items() for text in found]
    found = licenses.find_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(data)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(data)]


def test_each_license_notice_gets_its_own_name(spark):
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
           "Foundation; either version {} of the License, or (at your option) any later version.")
    notices = [
        ("GPL-2.0", "This program is free software; " + gnu.format("General Public License", 2)),
        ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "Foo is free software: " + gnu.format("General Public License", 3)),
        ("LGPL-2.1", "This library is free software; " + gnu.format("Lesser General Public License", 2.1)),
        ("AGPL-3.0", "This program is free software: " + gnu.format("Affero General Public License", 3)),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC0-1.0", "To the extent possible under law, A. Writer has waived all copyright and related or neighboring "
                    "rights to this work."),
        *license_templates.TEMPLATES,
    ]
    rows = [(i, f"Some words before. {text} And some after.") for i, (_, text) in enumerate(notices)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def data_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out(spark):
    """Labelled documents in two halves by a checksum of their id."""
    docs = spark.read.parquet(f"{data_root()}/documents.parquet").select("doc_id", "text")
    rows = docs.join(spark.read.parquet(f"{data_root()}/labels.parquet"), "doc_id").collect()
    halves = [[r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 2 == h] for h in (0, 1)]
    return [spark.createDataFrame(h, "doc_id long, text string, quality int, toxic int") for h in halves]


def test_toxicity_on_held_out_documents(spark):
    seen, unseen = held_out(spark)
    chain = toxicity.fit_toxicity(seen, seen.drop("text"), ["quality", "toxic"])
    found = toxicity.score_toxicity(unseen, chain).toPandas()
    flagged = found.p_toxic >= chain.thresholds[-1]
    assert found.toxic[flagged].mean() > 0.9 and flagged[found.toxic == 1].mean() > 0.9


def test_perplexity_tells_good_text_from_junk(spark, empty):
    seen, unseen = held_out(spark)
    scores = perplexity.perplexity(unseen, seen.where("quality = 1")).toPandas().merge(
        unseen.drop("text").toPandas(), on="doc_id")
    usual = scores.perplexity[scores.quality == 1].quantile([0.01, 0.99]).tolist()
    junk = scores.perplexity[scores.quality == 0]
    assert ((junk < usual[0]) | (junk > usual[1])).mean() > 0.6
    assert perplexity.perplexity(unseen.limit(3), empty).where("perplexity is not null").count() == 0


def test_texts_of_one_repeated_word_are_not_ordinary(spark):
    def repeats(text):
        words = text.lower().split()
        return sum(a == b for a, b in zip(words, words[1:])) > 0.3 * len(words)

    kept = {r.doc_id for r in perplexity.ordinary_documents(spark, data_root()).collect()}
    rows = [r for half in held_out(spark) for r in half.collect()]
    repeated = [r.doc_id in kept for r in rows if r.quality == 0 and repeats(r.text)]
    good = [r.doc_id in kept for r in rows if r.quality == 1]
    assert len(repeated) > 100 and np.mean(repeated) < 0.05 and np.mean(good) > 0.98
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # other tasks, same documents
    try:
        assert kept == {r.doc_id for r in perplexity.ordinary_documents(spark, data_root()).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
