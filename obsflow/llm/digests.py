"""Fingerprints of texts from their least probable features.

Each 64-byte window gets an entropy estimate: the mean logarithm of how far
back its bytes occurred last.  The corpus tells how rare each entropy level is.
Windows that are the rarest around (leftmost on ties) in many overlapping
stretches are features.  They go in order into a chain of Bloom filters, and
two fingerprints are compared by how many bits their filters share beyond
chance.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.shingles import scramble

WINDOW = 64          # bytes of a feature, and stretch in which it must be the rarest
LEVELS = 256
LEAST_WINS = 16      # stretches that a window must win to be a feature
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
PIECE = 1 << 20      # bytes of a text worked on at once


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of each whole window of ``data`` (bytes)."""
    order = np.argsort(data, kind="stable")
    gap = np.full(len(data), WINDOW)
    same = np.flatnonzero(data[order[1:]] == data[order[:-1]])
    gap[order[same + 1]] = np.minimum(order[same + 1] - order[same], WINDOW)
    sums = np.concatenate(([0], np.cumsum(np.log2(np.arange(1, WINDOW + 1))[gap - 1])))
    mean = (sums[WINDOW:] - sums[:-WINDOW]) / WINDOW
    return np.minimum(mean / np.log2(WINDOW) * LEVELS, LEVELS - 1).astype(np.int64)


def _features(data: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Start of every feature in ``data``, in order; at least one.

    Where no window wins often enough, those with the most wins are features.
    A text that repeats a phrase has very many of them, so equal ones count once.
    """
    levels = entropy_levels(data)
    key = rarity[levels] << 32 | np.arange(len(levels))
    span, reach = min(WINDOW, len(key)), 1
    while reach < span:                       # least key of each stretch, by doubling
        step = min(reach, span - reach)
        key = np.minimum(key[:-step], key[step:])
        reach += step
    winners, wins = np.unique(key & 0xFFFFFFFF, return_counts=True)
    enough, most = min(LEAST_WINS, len(key)), wins.max()
    if most >= enough:
        return winners[wins >= enough]
    best = winners[wins == most]
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[best]
    return best[np.sort(np.unique(windows, axis=0, return_index=True)[1])]


def fingerprint(text: bytes, rarity: np.ndarray) -> np.ndarray:
    """The text's Bloom filters, a row of packed bits each; none for no text.

    A text shorter than a window is one feature as a whole.
    """
    if not text:
        return np.zeros((0, FILTER_BITS // 8), np.uint8)
    data, hashes = np.frombuffer(text, np.uint8), []
    weights = scramble(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
    if len(data) < WINDOW:
        hashes.append(scramble(np.atleast_1d((data * weights[:len(data)]).sum() + np.uint64(len(data)))))
    for start in range(0, max(len(data) - WINDOW + 1, 0), PIECE):
        piece = data[start:start + PIECE + WINDOW - 1]
        at = _features(piece, rarity)
        windows = np.lib.stride_tricks.sliding_window_view(piece, WINDOW)[at]
        hashes.append(scramble((windows * weights).sum(axis=1, dtype=np.uint64)))
    hashes = np.concatenate(hashes)
    filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for i in range(BITS_PER_FEATURE):
        filters[row, (hashes >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How many bits each filter shares with its best partner, 0 (chance) to 1 (all).

    Filters of the shorter fingerprint look for a partner and weigh by their
    bits.  Two fingerprints without filters are alike, one is like no other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones = lambda x: np.bitwise_count(x).sum(axis=-1, dtype=np.int64)
    total, others = 0.0, ones(b)
    for part, size in zip(a, ones(a), strict=True):
        chance = size * others / FILTER_BITS
        most = np.minimum(size, others)
        total += size * max(0.0, float(((ones(part & b) - chance) / np.maximum(most - chance, 1e-9)).max()))
    return min(1.0, total / float(ones(a).sum()))


def level_rarity(docs: DataFrame) -> np.ndarray:
    """Each entropy level's rank by how many windows of all texts have it."""
    def count(batches):
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                for start in range(0, max(len(data) - WINDOW + 1, 0), PIECE):
                    counts += np.bincount(entropy_levels(data[start:start + PIECE + WINDOW - 1]), minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": counts})

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "level long, n long")
    rows = counts.groupBy("level").agg(F.sum("n").alias("n")).orderBy("n", "level").collect()
    rank = np.zeros(LEVELS, np.int64)
    rank[[r.level for r in rows]] = np.arange(len(rows))
    return rank


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id, text`` out so that each task has its documents in order.

    Adds ``part`` and ``extra``: each part ends with a copy of the first
    document of the next one (after the last part, of the first), so that every
    document's successor is in the same task.  Null ids come first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    cuts = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    part = lambda c: F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= c))
    first = {r.part: r.id for r in ids.groupBy(part(F.col("id")).alias("part")).agg(F.min("id").alias("id")).collect()}
    order = sorted(first)
    copies = spark.createDataFrame([(first[p], order[i - 1]) for i, p in enumerate(order)], "_id long, _copy int")
    return (docs.withColumn("_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
            .join(F.broadcast(copies), "_id", "left")       # a row for each part
            .withColumn("_parts", F.array_compact(F.array(
                F.struct(part(F.col("_id")).alias("part"), F.lit(False).alias("extra")),
                F.when(F.col("_copy").isNotNull(), F.struct(F.col("_copy").alias("part"), F.lit(True).alias("extra"))))))
            .select("doc_id", "text", F.explode("_parts").alias("_part")).select("doc_id", "text", "_part.*")
            .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "extra", "doc_id", "text"))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the next one's start."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of its edited form, and how alike they are.

    Of documents with one id, the successor is the next by text; only the
    first of those that start a part can follow the part before.
    """
    rarity = docs.sparkSession.sparkContext.broadcast(level_rarity(docs))
    code = lambda filters: base64.b64encode(filters.tobytes()).decode()

    def run(batches):
        ranks, before = rarity.value, None
        for batch in batches:
            rows = []
            for doc, text, part, extra in zip(*batch.columns, strict=True):
                part, extra, text = part.as_py(), extra.as_py(), text.as_py() or ""
                if extra and (before is None or before[3] != part):
                    continue
                own = fingerprint(text.encode(), ranks)
                if before is not None and before[3] == part:
                    changed = edited(before[1], text)
                    other = fingerprint(changed.encode(), ranks)
                    rows.append((before[0], len(before[1]), hashlib.sha256(changed.encode()).hexdigest(),
                                 code(before[2]), code(other), likeness(before[2], other), likeness(before[2], own)))
                before = None if extra else (doc.as_py(), text, own, part)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, one row each."""
    return fingerprint_documents(spark.read.parquet(f"{location}/documents.parquet"))


ship_by_value(__name__)
