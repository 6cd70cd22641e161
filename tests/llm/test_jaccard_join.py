"""The exact similarity join against all pairs, on groups that are linked, nearly linked and chained."""

from __future__ import annotations

import re

import numpy as np
import pytest

from fleetlens.llm import jaccard_join, prefixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, node string, n_shingles int"


def shingle_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(rows, width, percent):
    """doc_id -> smallest id that links reach; rows with the same id are one document."""
    sets = [(i, shingle_set(text, width)) for i, text in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def family(rng, words, length, copies, changes):
    """Made-up copies of one text with some words changed, drawn from few places so that changes coincide."""
    base = list(rng.choice(words, length))
    for _ in range(copies):
        copy = list(base)
        for at in rng.integers(0, length // 3, rng.integers(0, changes + 1)) * 3:
            copy[at] = str(rng.choice(words[:4]) if rng.random() < 0.5 else rng.choice(words))
        yield " ".join(copy)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(rng.choice(words, 70)) for _ in range(40)]
    texts += [t for length, changes in ((60, 4), (90, 5), (400, 20), (2500, 110), (7, 1)) for t in family(rng, words, length, 60, changes)]
    texts += [None, "", " \n", "one", "One", "two words", texts[0].upper(), texts[1].replace(" ", "\t\t"), " ".join(rng.choice(words, 30_000))]
    out = list(enumerate(texts))
    return [*out, out[5], (5, texts[9]), (None, texts[2]), (None, None)]


@pytest.mark.parametrize("width, percent, rare", [(5, 80, 2), (2, 80, 16), (3, 60, 4)])
def test_groups_match_all_pairs(spark, rows, width, percent, rare, monkeypatch):
    monkeypatch.setattr(prefixes, "RARE", rare)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    got = jaccard_join.jaccard_groups(table, width, percent).collect()
    expected = all_pairs(rows, width, percent)
    assert sorted(map(repr, map(tuple, got))) == sorted(
        repr((i, len(shingle_set(text, width)), expected.get(i))) for i, text in rows)
    assert len(set(expected.values())) < len(expected) - 100


def test_no_documents(spark):
    assert jaccard_join.jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        jaccard_join.jaccard_groups(spark.createDataFrame([], SCHEMA), percent=50)


def test_compared_pairs_grow_with_the_documents(spark):
    """Made-up texts that share a template but stay below the threshold: the last step gets few pairs to compare."""
    compared = []
    for copies in (250, 1000):
        rng = np.random.default_rng(copies)
        rows = []
        for node in range(1, copies + 1):  # a template of 100 shingles; runs of five are replaced, 12 to 15 in all
            gone = {int(i + k) for i in rng.choice(np.arange(0, 100, 5), 3, replace=False) for k in range(5)}
            own = rng.integers(1000, 1 << 60, len(gone))
            rows.append((node, node, 0, 100, 100, [*gone, *map(int, own)]))
        apart = spark.createDataFrame(rows, "node long, component long, pivot long, n long, n_pivot long, items array<long>")
        links = prefixes.links_apart(apart, 80)
        assert links.count() == sum(
            9 * len(set(a) ^ set(b)) <= 200 for i, (*_, a) in enumerate(rows) for *_, b in rows[:i])
        compared.append(prefixes.pairs_apart(prefixes.described(apart, 80), 80).count())
    assert compared[1] <= 5 * max(compared[0], copies)
