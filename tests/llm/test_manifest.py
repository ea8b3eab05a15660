"""The manifest against a plain Python tree, over sources of many sizes."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from obsflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """Root of the hashes, and beside each of them the hashes next to its path."""
    beside = [""] * len(nodes)
    paths = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, run in zip(range(0, len(nodes), 16), runs):
            for j in range(len(run)):
                for leaf in paths[i + j]:
                    beside[leaf] += "".join(run[:j] + run[j + 1:])
        paths = [sum(paths[i:i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [sha(*run) for run in runs]
    return nodes[0], beside


def expected(rows):
    leaves = {r[0]: sha(*[field(r[i]) for i in (0, 3, 2, 4, 1)]) for r in rows}
    sources = {}
    for r in sorted(rows):
        sources.setdefault("" if r[3] is None else "=" + r[3], []).append(r)
    names = sorted(sources, key=str.encode)
    trees = {n: climb([leaves[r[0]] for r in sources[n]]) for n in names}
    root, above = climb([trees[n][0] for n in names])
    out = {}
    for name, upper in zip(names, above):
        subroot, beside = trees[name]
        for r, own in zip(sources[name], beside):
            lower = r[1] and "".join(c.lower() if c.isascii() else c for c in r[1])
            changed = zlib.crc32(str(r[0]).encode()) % 5 == 0 and lower != r[1]
            out[r[0]] = (leaves[r[0]], subroot, root, sha(own, upper), not changed)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 1, "a": 16, "b": 300, "é": 2},
                                   {**{f"s{i}": 1 + i % 3 for i in range(20)}, None: 5, "": 3}])
def test_every_proof_equals_a_plain_tree(spark, sizes):
    texts = [None, "", "Plain Text", "no capitals", "É And Ascii"]
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            rows.append((number, texts[number % 5], None if number % 3 else "en", source, number % 11, "clash"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = expected([r[:5] for r in rows])
    got = manifest.prove(manifest.build(manifest.hashed_leaves(docs)), "found").collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == want
    assert len(got) == len(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.prove(manifest.build(manifest.hashed_leaves(empty)), "found").collect() == []
    rows = [(1, "x", None, "a", 1, "")] * 3 + [(None, "X", None, None, None, "")] * 2
    got = manifest.prove(manifest.build(manifest.hashed_leaves(spark.createDataFrame(rows, SCHEMA))), "found")
    assert got.where(F.col("verified")).count() == 5
