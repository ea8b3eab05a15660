"""Exact Jaccard join of documents on word shingles, as connected components.

Texts with equal shingle sets are one node.  Small sets are joined by listing
all subsets of the size that a partner must share: two that list the same
subset are linked without further comparison.  Large sets are posted in
inverted lists under their rarest shingles, as many as a partner cannot miss
all of.  The size between small and large is the one of least estimated cost.

Sets that share a list are then linked without pairing long lists (see
:mod:`obsflow.llm.linking`).  Bitmaps, which bound the difference of two sets
from below, discard most pairs before sets are compared.
"""

from __future__ import annotations

import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.linking import linked, long_lists, named, set_hash, sets_of_texts, with_widths
from obsflow.llm.shared import join_sized, stored
from obsflow.llm.shingles import ShingleHasher, by_length

PERCENT = 75
MOST_SMALL = 12        # larger sets have too many subsets for any cost
VERIFY_COST = 8        # one posting in an inverted list against one subset
SKETCH_BITS = 20
FREQUENT = 3           # doublings above the mean count from which lists are split
SPLITS = 64
SEEN = 1 << 20         # sets that a task remembers to have posted


def least_overlap(a: int, b: int) -> int:
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def subset_sizes(n: int, boundary: int) -> list[int]:
    """Overlaps that a set of ``n`` needs with partners up to ``boundary``."""
    partners = range(-(-PERCENT * n // 100), min(boundary, 100 * n // PERCENT) + 1)
    return sorted({least_overlap(n, m) for m in partners})


def choose_boundary(sizes: dict[int, int]) -> int:
    """The largest size joined by subsets, for counts of sets by size."""
    def cost(boundary: int) -> int:
        return sum(count * (sum(math.comb(n, c) for c in subset_sizes(n, boundary)) if n <= boundary else 0)
                   + count * (VERIFY_COST * prefix_length(n) if n >= PERCENT * (boundary + 1) / 100 else 0)
                   for n, count in sizes.items())
    return min(range(MOST_SMALL + 1), key=cost)


def bitmap(found: np.ndarray) -> np.ndarray:
    """Parity of the members by place, with at least twice as many bits as members."""
    width = max(128, 1 << (2 * len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).view(np.int64)


def _profile(batches):
    """Size, set hash and bitmap of each document; last, shingle counts by bucket."""
    hasher, counts, waiting, held = ShingleHasher(), np.zeros(1 << SKETCH_BITS, np.int64), [], 0
    for batch in by_length(batches):
        nodes, sizes, bits = [], [], []
        for text in batch.column(1):
            found = hasher.shingles(text.as_py())
            sizes.append(len(found))
            nodes.append(set_hash(found) if len(found) else None)
            bits.append(bitmap(found))
            waiting.append((found >> np.uint64(64 - SKETCH_BITS)).astype(np.int32))
            held += len(found)
            if held > 1 << 21:
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                waiting, held = [], 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             long_lists(bits), pa.nulls(len(nodes), pa.binary())], ["doc_id", "node", "n_shingles", "bits", "sketch"])
    if waiting:
        counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
    yield pa.RecordBatch.from_arrays(
        [*[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, pa.list_(pa.int64())),
         pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())],
        ["doc_id", "node", "n_shingles", "bits", "sketch"])


def _doublings(profiles: DataFrame) -> np.ndarray:
    """How often each bucket's count doubles the mean: a fixed-size table."""
    counts = (profiles.where("sketch is not null").select("sketch").rdd
              .map(lambda row: np.frombuffer(zlib.decompress(row[0]), np.int64))
              .treeAggregate(np.zeros(1 << SKETCH_BITS, np.int64), lambda a, b: a + b, lambda a, b: a + b))
    return np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1.0)).astype(np.uint8)


def _poster(doublings, boundary: int):
    """Post documents (doc_id, text) under subsets or their rarest shingles.

    ``kind`` is 0 for a shingle, from 1 to ``SPLITS`` for a part of a frequent
    one's list, and beyond that ``SPLITS`` plus the size of a subset.  Copies
    within a task are posted once, as far as it remembers them.
    """
    def post(batches):
        hasher, common, seen = ShingleHasher(), doublings.value, set()
        for batch in by_length(batches):
            tokens, nodes, sizes, kinds = [], [], [], []
            for text in batch.column(1):
                found = hasher.shingles(text.as_py())
                n, node = len(found), set_hash(found)
                if not n or node in seen:
                    continue
                if len(seen) == SEEN:
                    seen.clear()
                seen.add(node)
                if n <= boundary:
                    for share in subset_sizes(n, boundary):
                        keys = [xxhash.xxh3_64_intdigest(found[list(c)].tobytes(), seed=share) - (1 << 63)
                                for c in itertools.combinations(range(n), share)]
                        tokens.append(np.array(keys, np.int64))
                        kinds.append(np.full(len(keys), SPLITS + share, np.int16))
                if 100 * n >= PERCENT * (boundary + 1):
                    level = common[found >> np.uint64(64 - SKETCH_BITS)]
                    rarest = np.lexsort((found, level))[:prefix_length(n)]
                    tokens.append(found[rarest].view(np.int64))
                    kinds.append(np.where(level[rarest] >= FREQUENT, 1 + node % SPLITS, 0).astype(np.int16))
                for added in tokens[len(nodes):]:
                    nodes.append(np.full(len(added), node, np.int64))
                    sizes.append(np.full(len(added), n, np.int32))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (tokens, nodes, sizes, kinds)],
                    ["token", "node", "size", "kind"])
    return post


def _subset_links(lists: DataFrame) -> DataFrame:
    """Links of sets that list the same subset, each to the smallest such set.

    If any two members of a list are linked by it, so is each of them with the
    smallest member, whose needed overlap is no larger.
    """
    first = lists.groupBy("token", "kind").agg(F.min(F.struct("size", "node")).alias("first"))
    needed = F.ceil(PERCENT * (F.col("size") + F.col("first.size")) / (100 + PERCENT))
    return (lists.join(first, ["token", "kind"])
            .where((F.col("node") != F.col("first.node")) & (F.col("kind") - SPLITS >= needed))
            .select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct())


def _possible(nodes: DataFrame):
    """Drops pairs ``a, b`` that sizes or bitmaps prove to be too different."""
    def possible(pairs: DataFrame) -> DataFrame:
        side = lambda c: nodes.select(F.col("node").alias(c), F.struct("n_shingles", "bits").alias(f"_{c}"))
        a, b = F.col("_a"), F.col("_b")
        wide, other = F.size(a["bits"]), F.size(b["bits"])
        # A bitmap of twice the width is folded once.
        folded = lambda bits, n: F.zip_with(F.slice(bits, F.lit(1), n), F.slice(bits, n + 1, n),
                                            lambda x, y: x.bitwiseXOR(y))
        differing = F.aggregate(F.zip_with(
            F.when(wide > other, folded(a["bits"], other)).otherwise(a["bits"]),
            F.when(other > wide, folded(b["bits"], wide)).otherwise(b["bits"]),
            lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
        sizes = a["n_shingles"], b["n_shingles"]
        close = 100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)
        return (pairs.join(side("a"), "a").join(side("b"), "b").where(close)
                .where((100 + PERCENT) * differing <= (100 - PERCENT) * (sizes[0] + sizes[1])).select("a", "b"))
    return possible


def _close(sizes, bitmaps, other_sizes, other_bitmaps) -> np.ndarray:
    """As ``_possible``, for all pairs of two blocks."""
    near = 100 * np.minimum.outer(sizes, other_sizes) >= PERCENT * np.maximum.outer(sizes, other_sizes)
    wide, other = (np.array([len(b) for b in x]) for x in (bitmaps, other_bitmaps))
    for a, b in itertools.product(np.unique(wide), np.unique(other)):
        rows, columns, width = np.flatnonzero(wide == a), np.flatnonzero(other == b), min(a, b)
        if max(a, b) > 2 * width:
            continue  # too different in size
        # As unsigned words: a signed one would count the bits of its absolute value.
        first, second = (np.stack([x[i] for i in at]).view(np.uint64).reshape(len(at), -1, width)
                         for x, at in ((bitmaps, rows), (other_bitmaps, columns)))
        first, second = np.bitwise_xor.reduce(first, axis=1), np.bitwise_xor.reduce(second, axis=1)
        differing = np.zeros((len(rows), len(columns)), np.int64)
        for word in range(width):
            differing += np.bitwise_count(first[:, word, None] ^ second[:, word])
        allowed = (100 - PERCENT) * np.add.outer(sizes[rows], other_sizes[columns])
        near[np.ix_(rows, columns)] &= (100 + PERCENT) * differing <= allowed
    return near


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links reach.  Null and empty
    texts have no shingles and stand alone.  Rows with equal texts are linked;
    a null ``doc_id`` never names a component unless all of it is null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profiles = stored(texts.mapInArrow(_profile, "doc_id long, node long, n_shingles long, bits array<long>, sketch binary"))
    doublings = texts.sparkSession.sparkContext.broadcast(_doublings(profiles))
    profiles = profiles.where("sketch is null").drop("sketch")
    small = {r[0]: r[1] for r in profiles.where(F.col("n_shingles").between(1, 2 * MOST_SMALL))
             .groupBy("n_shingles").count().collect()}
    boundary = choose_boundary(small)

    nodes = stored(profiles.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")))

    posted = texts.mapInArrow(_poster(doublings, boundary), "token long, node long, size int, kind short")
    hot, subset = F.col("kind").between(1, SPLITS), F.col("kind") > SPLITS
    # Repeats go, and shingles of one set are dropped, where the shuffle has put them.
    lists = stored(posted.repartition("token", "kind").dropDuplicates(["token", "kind", "node"])
                   .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("token", "kind")))
                   .where((F.col("n") > 1) | hot))
    # Only lists that were split are counted again.
    inverted = lists.where("kind = 0").select("token", "node", "size", F.col("n").alias("width")).unionByName(
        stored(with_widths(lists.where(hot))))
    least, roots = nodes.select("node", "least"), nodes.select("node", F.col("node").alias("root"))
    roots = linked(inverted, roots,
                   _subset_links(lists.where(subset)), _possible(nodes),
                   nodes.select("node", F.col("n_shingles").alias("size"), F.col("bits").alias("found")), _close,
                   sets_of_texts(texts, least), PERCENT)
    return named(profiles.drop("bits"), least, roots)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a kept one's group.

    Of each component the document with the least ``doc_id`` stays, so the
    component's name is the one that is kept.  Repeated rows of it stay too.
    """
    others = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return join_sized(docs, stored(others), ["doc_id"], "left_anti")


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similar_groups(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))


ship_by_value(__name__)
