"""Ranked search, fingerprint classes and source wording against plain Python versions.

The texts are made up for these tests; their odd characters and repetitions are deliberate.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fleetrow.llm import divergence, ranked_search, simhash
from fleetrow.llm.transducer import Transducer

SCHEMA = "doc_id long, text string, lang string, source string, n string, bits string, score string"
STEMS = "ar bel cor dun est fal gor hin ost pul ral sen tur vor wex yam é ß".split()


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(rng, words=30):
    return " ".join("".join(rng.choices(STEMS, k=rng.randint(1, 2))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    found = [(i, sentence(rng, rng.randint(1, 60))) for i in range(150)]
    found += [(200 + i, t.upper()) for i, t in found[:20]]
    found += [(230 + i, t.replace(" ", "\n\t ") + rng.choice([" x", ""])) for i, t in found[20:60]]
    found += [(300, None), (301, ""), (302, " \n\n "), (303, "one"), (304, "one two"), (305, "Σας 3×4 don't <|x"),
              (306, sentence(rng, 20_000)), (307, "ar " * 40), (308, "1 2 3 - 4"), (5, found[5][1])]
    return [(i, t, [None, "aa", "bb", "cc"][i % 4 if i != 303 else 3] if i % 4 != 3 or i == 303 else "aa",
             f"s{i * i % 7}" if i % 7 else None, "x", None, "7") for i, t in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ranks_equal_scoring_every_document(spark, docs, rows, empty):
    rng = random.Random(4)
    shared = sentence(rng, 6)
    items = [(i, f"{shared} {sentence(rng, 8)}" if i % 2 else sentence(rng, 5)) for i in range(30)]
    items += [(40, None), (41, " - "), (42, "zzz"), (43, "3 AR one Σας"), (None, "ar")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text))
    counts = [(i, Counter(split(t))) for i, t, *_ in rows]
    counts = [(i, c) for i, c in counts if c]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    expected = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)) if t in c)
            scores += [(-score, doc)] if score else []
        if item is not None:
            expected |= {(item, r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:10])}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(docs, table).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert ranked_search.rank_documents(empty, table).count() == 0
    assert ranked_search.rank_documents(docs, table.limit(0)).count() == 0


def test_shared_sums_add_common_terms_once():
    items = [[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 2], [5], [6, 7]]
    values = np.random.default_rng(1).integers(0, 9, (8, 5))
    sums = ranked_search.SharedSums(items, 8)
    assert sums(values).tolist() == [values[item].sum(axis=0).tolist() for item in items]
    assert sum(len(r) for r in sums.rounds) + len(sums.parts) < sum(map(len, items))


@pytest.mark.parametrize("most", [1 << 16, 20])
def test_fingerprint_classes_equal_all_pairs(docs, rows, empty, most, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_IN_TREE", most)  # also with shards cut into parts
    marks = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in marks}
    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 2:
                old, new = sorted((component[a], component[b]))[::-1]
                component = {i: new if c == old else c for i, c in component.items()}
    found = simhash.near_copies(docs).collect()
    assert {tuple(r) for r in found} == {(i, f"{m:016x}", component[i]) for i, m in marks.items()}
    assert len(found) == len(rows)
    assert simhash.near_copies(empty).count() == 0


def test_trees_find_all_neighbours():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 1 << 63, 12, np.uint64)[rng.integers(0, 12, 900)]
    for _ in range(3):
        bits ^= np.uint64(1) << rng.integers(0, 12, 900, np.uint64)
    group = np.sort(rng.integers(0, 3, 900))
    for radius in (0, 2, 3):
        found = {(int(b), int(a)) for x, y in simhash.BKTrees(bits, group, radius).neighbours() for a, b in zip(x, y)}
        near = np.bitwise_count(bits[:, None] ^ bits) <= radius
        expected = np.argwhere(near & (group[:, None] == group) & (np.arange(900)[:, None] > np.arange(900)))
        assert found == {(int(a), int(b)) for a, b in expected}


def test_transducer_numbers_terms_in_order():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abcé漢z", k=rng.randint(1, 6))).encode() for _ in range(3000)})
    built = Transducer(terms, first=7)
    texts = [t.decode() for t in terms] + ["", "q", "abcabcabcabc"]
    assert built.ordinals(pa.array(texts, pa.large_string())).tolist() == [*range(7, 7 + len(terms)), -1, -1, -1]
    assert list(built) == texts[:-3] and len(built.final) < len(terms)
    assert list(Transducer([])) == [] and Transducer([]).ordinals(pa.array(["a", ""], pa.large_string())).tolist() == [-1, -1]


@pytest.mark.parametrize("limits", [{}, {"TERMS_PER_TRANSDUCER": 30, "TERMS_PER_PASS": 100, "_BLOCK": 16, "_SOURCES_AT_ONCE": 2}])
def test_source_wording_equals_counting_by_hand(docs, rows, empty, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    texts = [(lang or "", source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(t))))
             for _, t, lang, source, *_ in rows]
    expected = set()
    for lang in {x[0] for x in texts}:
        held = Counter(t for at, _, c in texts if at == lang for t in c)
        kept = [t for t, n in held.items() if n >= 10]
        groups = {s: Counter() for at, s, _ in texts if at == lang}
        for at, s, c in texts:
            if at == lang:
                groups[s].update({t: c[t] for t in kept})

        def share(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        shares = {s: share(c) for s, c in groups.items()}
        whole = share(sum(groups.values(), Counter()))
        part = lambda p, q: (p - q) * (p - q) // (p + q)
        for s, p in shares.items():
            pairs = [(-sum(part(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            over = [(-part(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for name, found in (("pair", sorted(pairs)), ("term", sorted(over)[:10])):
                expected |= {(lang, s, name, item.decode(), -value, r + 1) for r, (value, item) in enumerate(found)}
    found = divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r[0] for r in expected if r[2] == "term"} and divergence.source_divergence(empty).count() == 0
