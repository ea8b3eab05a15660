"""Near duplicates by an inverted join on the coordinates of MinHash signatures.

Two sets agree in each coordinate of their signatures with a chance equal to
their similarity.  Documents are posted under pairs of coordinate and value.
Similar ones agree in a known least number of coordinates, so each can leave
out as many of its most frequent pairs, which are what long lists are made of.
Pairs of documents that meet are kept if enough of their whole signatures
agrees, and then confirmed on their full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.linking import linked, named, set_hash, sets_of_texts, with_widths
from obsflow.llm.shared import stored
from obsflow.llm.shingles import ShingleHasher, by_length, scramble

PERCENT = 85
COORDINATES = 128  # of a signature
POSTED = 32        # of these, the ones that documents are posted under
MISSED = 1e-8      # chance that a pair just similar enough agrees in too few
PIECE = 1 << 13    # shingles that are hashed at once


def least_matches(coordinates: int) -> int:
    """In how many coordinates similar sets agree, but for a chance of ``MISSED``."""
    p, chance = PERCENT / 100, 0.0
    for matches in range(coordinates + 1):
        chance += math.comb(coordinates, matches) * p**matches * (1 - p)**(coordinates - matches)
        if chance > MISSED:
            return matches
    return coordinates


def signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), PIECE):
        np.minimum(least, np.multiply.outer(factors, found[start:start + PIECE]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches):
    """Size, set hash and signature of each document (doc_id, text)."""
    hasher = ShingleHasher()
    factors = scramble(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in by_length(batches):
        sets = [hasher.shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([len(s) for s in sets], pa.int64()),
             pa.array([signature(s, factors) if len(s) else None for s in sets], pa.list_(pa.int32()))],
            ["doc_id", "node", "n_shingles", "signature"])


def _posted(nodes: DataFrame) -> DataFrame:
    """``token, node, size``: each node under the rarest of its coordinates that others share.

    Values that no other node has come first in that order and need no posting.
    """
    pair = F.posexplode(F.slice("signature", 1, POSTED))
    tokens = (nodes.select("node", "n_shingles", pair.alias("coordinate", "value"))
              .select("node", "n_shingles", F.xxhash64("coordinate", "value").alias("token")))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = (tokens.join(shared, "token").groupBy("node", F.col("n_shingles").alias("size"))
           .agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("own")))
    most = POSTED - least_matches(POSTED) + 1
    left = F.greatest(most - (POSTED - F.size("own")), F.lit(0))
    return own.select(F.explode(F.slice("own.token", F.lit(1), left)).alias("token"), "node", "size")


def _agreeing(nodes: DataFrame):
    """Keeps pairs ``a, b`` that fit in size and agree in enough coordinates."""
    def possible(pairs: DataFrame) -> DataFrame:
        side = lambda c: nodes.select(F.col("node").alias(c), F.struct("n_shingles", "signature").alias(f"_{c}"))
        a, b = F.col("_a"), F.col("_b")
        matches = F.size(F.filter(F.zip_with(a["signature"], b["signature"], lambda x, y: x == y), lambda same: same))
        sizes = a["n_shingles"], b["n_shingles"]
        return (pairs.join(side("a"), "a").join(side("b"), "b")
                .where(100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes))
                .where(matches >= least_matches(COORDINATES)).select("a", "b"))
    return possible


def _close(sizes, signatures, other_sizes, other_signatures) -> np.ndarray:
    """As ``_agreeing``, for all pairs of two blocks."""
    first, second = np.stack(signatures).T, np.stack(other_signatures).T
    matches = np.zeros((len(sizes), len(other_sizes)), np.int16)
    for one, other in zip(first, second, strict=True):
        matches += one[:, None] == other
    fits = 100 * np.minimum.outer(sizes, other_sizes) >= PERCENT * np.maximum.outer(sizes, other_sizes)
    return fits & (matches >= least_matches(COORDINATES))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links reach, and that document
    is ``kept``.  Null and empty texts have no shingles, stand alone and are
    kept.  Rows with equal texts are linked.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profiles = stored(texts.mapInArrow(_sign, "doc_id long, node long, n_shingles long, signature array<int>"))
    nodes = stored(profiles.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    alone = nodes.select("node", F.col("node").alias("root"))
    none = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false")
    least = nodes.select("node", "least")
    sketches = nodes.select("node", F.col("n_shingles").alias("size"), F.col("signature").alias("found"))
    roots = linked(stored(with_widths(_posted(nodes))), alone, none, _agreeing(nodes), sketches, _close, sets_of_texts(texts, least), PERCENT)
    return named(profiles, least, roots).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate component of every document, and the one that stays."""
    return near_duplicates(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))


ship_by_value(__name__)
