"""Alignments against plain Python, and the hash of pairs."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from obsflow.llm import alignment

# Texts made up for the test, with odd ones: none, a changed space sign, bytes, one long word.
WORDS = "the tokenizer aligns Überzug naïve 中文字 don't <|endoftext|> </s> 12,345 zz🙂 x".split()
RANDOM = random.Random(5)
TEXTS = [None, "", " ", "  two  spaces ", "a▁b", "﻿mark\n\n\tend", "zq" * 3000, "a" * 70_001,
         *[" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(1, 60))) for _ in range(60)]]


def plain(texts):
    """Groups of ids for each text, by walking both token lists."""
    folder = os.environ["TOKENIZER_DIR"]
    tools = alignment.Tokenizers(folder)
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    size = dict(enumerate(tools.lengths[0]))
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = tools.second.encode(text) if text else []
        if b"".join(tools.pieces[i] for i in b) != f" {text}".encode():
            a, b = [], []
        groups, at_a, at_b = [], 0, 0
        a, b = collections.deque(a), collections.deque(b)
        while a:
            group = [a.popleft()], [b.popleft()]
            at_a, at_b = at_a + size[group[0][0]], at_b + len(tools.pieces[group[1][0]])
            while at_a != at_b:
                if at_a < at_b:
                    group[0].append(a.popleft())
                    at_a += size[group[0][-1]]
                else:
                    group[1].append(b.popleft())
                    at_b += len(tools.pieces[group[1][-1]])
            groups.append(group)
        yield groups


def test_alignments_equal_a_plain_walk(spark, monkeypatch):
    groups = dict(enumerate(plain(TEXTS)))
    counts = collections.Counter()
    for own in groups.values():
        counts.update({(a, b) for g in own for a in set(g[0]) for b in set(g[1])})
    most = collections.Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = {}
    for i, own in groups.items():
        times = collections.Counter()
        for g in own:
            first, second = map(collections.Counter, g)
            times.update({(a, b): n * m for a, n in first.items() for b, m in second.items()})
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in own)
        want[i] = (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), sum(times.values()),
                   sum(n for p, n in times.items() if counts[p] == most[p[0]]),
                   sum(n * counts[p] for p, n in times.items()),
                   text and hashlib.sha256(text.encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, a string")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for pairs_at_once in (alignment.MOST_PAIRS, 150):
        monkeypatch.setattr(alignment, "MOST_PAIRS", pairs_at_once)
        got = alignment.align(docs.repartition(3), os.environ["TOKENIZER_DIR"]).collect()
        assert {r.doc_id: tuple(r[c] for c in columns) for r in got} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, os.environ["TOKENIZER_DIR"]).collect() == []


def test_hash_numbers_each_pair_once():
    random_pairs = np.unique(np.random.default_rng(3).integers(0, 1 << 32, 50_000))
    parts = (random_pairs >> 16) % alignment.PARTS
    own = {int(p): random_pairs[parts == p] for p in np.unique(parts)}
    table = alignment.PairCounts.of({p: alignment.hash_levels(x) for p, x in own.items()}, own, 16, 1 << 16)
    assert sorted(table.numbers(random_pairs)) == list(range(len(random_pairs)))
    missing = np.setdiff1d(np.arange(1000), random_pairs)
    with pytest.raises(KeyError):
        table.numbers(missing)
    with pytest.raises(ValueError):
        alignment.hash_levels(np.array([5, 5]))
