"""Repeated passages and near duplicates against brute force over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm import near_duplicates, repeats
from tidewater.operators.components import components

ODD_TEXTS = [None, "", "x", "x y", "X  y!", ". .", " ".join(["a"] * 90), "x"]


def plain_repeats(texts, window):
    split = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if count[tuple(words[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("window", [4, 35])
def test_repeats_match_plain_search(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "BLOCK_CHARS", 2000)
    monkeypatch.setattr(repeats, "RANGE_PRINTS", 50)
    draw = random.Random(3)
    base = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(2000)]
    texts = list(ODD_TEXTS)
    for i in range(50):
        a = draw.randrange(1800)
        texts.append(" ".join(base[a : a + draw.randint(1, 60)] + [f"u{i}"] * draw.randint(0, 3) + base[a // 2 : a // 2 + draw.randint(0, 80)]))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: r for r in repeats.remove_repeats(rows, window).collect()}
    for i, expected in enumerate(plain_repeats(texts, window)):
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == expected
        assert sum(s["length"] for s in got[i]["spans"]) == expected[1]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def plain_classes(texts, similarity):
    sets = []
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    links, parent = [0] * len(texts), list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b) - 1e-9:
                links[i] += 1
                links[j] += 1
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return [(find(i), links[i]) for i in range(len(texts))]


def test_near_duplicates_match_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TOGETHER", 20)
    draw = random.Random(5)
    texts = list(ODD_TEXTS)
    for copies in (1, 2, 5, 60, 3, 1, 2):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randint(5, 150))]
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, 6)):
                own[draw.randrange(len(own))] = f"w{draw.randrange(400)}"
            texts.append(" ".join(own))
    texts += texts[10:20]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    got = near_duplicates.near_duplicates(rows).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == dict(enumerate(plain_classes(texts, 0.8)))
    assert all(r["is_first"] == (r["doc_id"] == r["class_id"]) for r in got)
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_rows_without_id_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, None), (1, "q r s")], "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows).collect()
    assert len(got) == 4
    assert sorted(r["n_links"] for r in got) == [0, 0, 1, 1]


def test_prefixes_shorten_until_recall():
    assert near_duplicates.prefix_length(0.8, 0.5) == 8
    length = near_duplicates.prefix_length(0.8, 0.9999)
    assert 1 - (1 - 0.8**length) ** near_duplicates.TREES >= 0.9999


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
