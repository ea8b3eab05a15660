"""Near duplicates by signatures, and groups of near copies, against all pairs."""

import itertools
import random

import pytest

from obsflow.llm import linking, signatures, similar

RANDOM = random.Random(11)
LETTERS = "abcdefghij"


def made_up(n):
    return ["".join(RANDOM.choices(LETTERS, k=4)) for _ in range(n)]


def changed(words, times):
    out = list(words)
    for _ in range(times):
        out[RANDOM.randrange(len(out))] = made_up(1)[0]
    return " ".join(out)


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(texts, percent):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return sets, root


BASE, PASSAGE = made_up(120), made_up(40)
# Made-up texts: odd ones, a hot group of near copies at every distance, and texts that share a passage.
TEXTS = [None, "", " \t", "one", "One", "a b c d", "a b c d e f",
         *[changed(BASE, RANDOM.randint(0, 9)) for _ in range(150)],
         *[" ".join(PASSAGE + made_up(RANDOM.randint(5, 60))) for _ in range(60)],
         *[changed(made_up(30), 0) for _ in range(20)]]


@pytest.mark.parametrize("find, percent", [(signatures.near_duplicates, 85), (similar.similar_groups, 75)])
def test_components_equal_all_pairs(spark, monkeypatch, find, percent):
    monkeypatch.setattr(linking, "SHORT_LIST", 8)
    monkeypatch.setattr(linking, "BLOCK_SETS", 40)
    monkeypatch.setattr(linking, "COLUMNS", 64)
    sets, root = components(TEXTS, percent)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, node int")
    rows = find(docs.repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}
    if percent == signatures.PERCENT:
        assert {r.doc_id for r in rows if r.kept} == set(root)


@pytest.mark.parametrize("find", [signatures.near_duplicates, similar.similar_groups])
def test_empty_tables(spark, find):
    assert find(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_least_matches():
    assert 0 < signatures.least_matches(32) < 32 * 0.85
    assert signatures.least_matches(32) < signatures.least_matches(128) < 128 * 0.85
