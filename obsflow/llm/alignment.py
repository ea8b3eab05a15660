"""Which tokens of two tokenizers cover the same bytes, counted over a corpus.

Both tokenizers cut a text into byte ranges.  Where ranges of both end at the
same byte, the text falls into groups, and all tokens of a group are linked.
How many documents link a pair of ids tells how reliably one id stands for the
other.

The first pass encodes each document once and keeps its ids.  The distinct
pairs get a minimal perfect hash, built for parts of the first tokenizer's ids
in parallel, so that their counts are a plain vector which tasks fill and add
up in a tree.  A last pass aligns the kept ids again and looks the counts up.
Only a bounded number of pairs is held at once; more take further passes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.shared import stored
from obsflow.llm.shingles import by_length, scramble

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART = 1 << 20        # bytes of texts or ids that are aligned at once, or one text
WIDE = 1 << 12        # links from which the ids of a group are counted before they are paired
PARTS = 64            # parts of the pairs, by the first id; each has its own hash
HELD = 1 << 21        # distinct pairs that a task keeps before it hands them on
MOST_PAIRS = 1 << 23  # pairs whose counts are held at once, about 20 bytes each
SPARE = 2             # bits for each key of a level of the hash
LEVELS = 48


class Tokenizers:
    """Both tokenizers, and the length in bytes of each of their tokens."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken
        with open(os.path.join(folder, BYTE_TOKENIZER), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.pieces = [self._bytes(i) for i in range(len(self.second))]
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(p) for p in self.pieces])
        for token, rank in ranks.items():
            self.lengths[0][rank] = len(token)

    def _bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both; none where the tokens' bytes are not those of the text."""
        first, second = [], []
        for text, ids in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True):
            same = bool(text) and b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode()
            first.append(self.first.encode_to_numpy(f" {text}") if same else np.zeros(0, np.uint32))
            second.append(np.array(ids if same else [], np.uint32))
        return first, second


class Aligned:
    """The groups of several documents, whose ids are given one after another.

    Both tokenizers cover the same bytes of each document, so positions can be
    counted through all of them.
    """

    def __init__(self, first: list[np.ndarray], second: list[np.ndarray], lengths) -> None:
        self.ids = [np.concatenate(x).astype(np.int64) for x in (first, second)]
        self.starts = [np.concatenate(([0], np.cumsum([len(i) for i in x]))) for x in (first, second)]
        ends = [np.cumsum(n[i]) for n, i in zip(lengths, self.ids, strict=True)]
        marks = np.zeros((2, (ends[0][-1] if len(ends[0]) else 0) + 1), bool)
        marks[0, ends[0]], marks[1, ends[1]] = True, True
        self.last = [marks[1, ends[0]], marks[0, ends[1]]]
        self.group = [np.cumsum(x) - x for x in self.last]
        n = int(self.last[0].sum())
        self.sizes = [np.bincount(g, minlength=n) for g in self.group]
        self.until = [np.cumsum(s) for s in self.sizes]  # tokens up to the end of a group
        # groups that begin before each document
        self.groups_before = np.concatenate(([0], np.cumsum(self.last[0])))[self.starts[0]]

    def groups_and_links(self) -> tuple[np.ndarray, np.ndarray]:
        links = np.concatenate(([0], np.cumsum(self.sizes[0] * self.sizes[1])))[self.groups_before]
        return np.diff(self.groups_before), np.diff(links)

    def written(self, names: list[bytes]) -> list[bytes]:
        """``a1,a2|b1;a3|b2`` for each document; ``names`` has each id with each separator."""
        first = np.arange(len(self.ids[0])) + (self.until[1] - self.sizes[1])[self.group[0]]
        second = np.arange(len(self.ids[1])) + self.until[0][self.group[1]]
        merged = np.empty(len(first) + len(second), np.int64)
        merged[first] = 3 * self.ids[0] + self.last[0]
        merged[second] = 3 * self.ids[1] + 2 * self.last[1]
        cuts = (self.starts[0] + self.starts[1]).tolist()
        return [b"".join(map(names.__getitem__, merged[a:b].tolist()))[:-1] for a, b in zip(cuts, cuts[1:])]

    def links(self, bits: int, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair and number of links of each distinct pair of a document.

        A pair is the first id, shifted by ``bits``, and the second.  ``only``
        says which first ids to take.
        """
        wide = self.sizes[0] * self.sizes[1] > WIDE
        document = np.repeat(np.arange(len(self.starts[0]) - 1), np.diff(self.starts[0]))
        take = ~wide[self.group[0]] if only is None else ~wide[self.group[0]] & only[self.ids[0]]
        group, a = self.group[0][take], self.ids[0][take]
        times = self.sizes[1][group]
        before = np.cumsum(times) - times
        b = self.ids[1][np.repeat((self.until[1] - self.sizes[1])[group] - before, times) + np.arange(times.sum())]
        shift = 2 * bits
        keys = [np.repeat(document[take] << shift | a << bits, times) | b]
        found, counts = np.unique(keys[0], return_counts=True)
        keys, numbers = [found], [counts]
        for g in np.flatnonzero(wide):
            ids = [np.unique(i[u[g] - s[g]:u[g]], return_counts=True)
                   for i, u, s in zip(self.ids, self.until, self.sizes, strict=True)]
            if only is not None:
                ids[0] = tuple(x[only[ids[0][0]]] for x in ids[0])
            at = document[self.until[0][g] - 1]
            keys.append((at << shift | ids[0][0][:, None] << bits | ids[1][0]).ravel())
            numbers.append((ids[0][1][:, None] * ids[1][1]).ravel())
        if len(keys) > 1:
            found, where = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.zeros(len(found), np.int64)
            np.add.at(counts, where, np.concatenate(numbers))
        return found >> shift, found & ((1 << shift) - 1), counts


def _place(keys: np.ndarray, level: int) -> np.ndarray:
    return scramble(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of a minimal perfect hash of distinct keys.

    A key's bit is set in the first level where no other key that is left has
    the same place.  Its number is that of the set bits before its own.
    """
    levels = []
    while len(keys):
        if len(levels) == LEVELS:
            raise ValueError("keys are not distinct")
        size = 64 * -(-SPARE * len(keys) // 64)
        place = (_place(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[place]]
    return levels


@dataclass
class PairCounts:
    """Numbers for pairs of ids by hash, with the pairs themselves and their counts."""

    bits: int
    taken: np.ndarray   # whether pairs of a first id are held
    words: np.ndarray   # all bitmaps one after another
    before: np.ndarray  # set bits before each word
    offset: np.ndarray  # first word of a part's level
    size: np.ndarray    # bits of a part's level
    pairs: np.ndarray
    counts: np.ndarray | None = None
    most: np.ndarray | None = None  # the highest count of each first id

    @classmethod
    def of(cls, parts: dict[int, list[np.ndarray]], pairs: dict[int, np.ndarray], bits: int, first_ids: int) -> PairCounts:
        levels = [(part, n, words) for part, all_levels in parts.items() for n, words in enumerate(all_levels)]
        words = np.concatenate([x[2] for x in levels])
        offset, size, at = np.zeros((PARTS, LEVELS), np.int64), np.zeros((PARTS, LEVELS), np.int64), 0
        for part, n, own in levels:
            offset[part, n], size[part, n], at = at, 64 * len(own), at + len(own)
        set_bits = np.bitwise_count(words).astype(np.int64)
        table = cls(bits, np.isin(np.arange(first_ids) % PARTS, list(parts)), words,
                    np.cumsum(set_bits) - set_bits, offset, size, np.zeros(0, np.int64))
        given = np.concatenate([pairs[p] for p in parts])
        table.pairs = np.empty(len(given), np.int64)
        table.pairs[table._numbers(given)] = given
        return table

    def _numbers(self, pairs: np.ndarray) -> np.ndarray:
        part, out, left = (pairs >> self.bits) % PARTS, np.full(len(pairs), -1), np.arange(len(pairs))
        for level in range(LEVELS):
            left = left[self.size[part[left], level] > 0]
            if not len(left):
                break
            place = (_place(pairs[left], level) % self.size[part[left], level].astype(np.uint64)).astype(np.int64)
            word, bit = self.offset[part[left], level] + (place >> 6), (place & 63).astype(np.uint64)
            hit = self.words[word] >> bit & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return out

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair; a pair that is not held is an error."""
        found = self._numbers(pairs)
        if (found < 0).any() or (self.pairs[found] != pairs).any():
            raise KeyError("a pair of token ids was not seen in the first pass")
        return found

    def with_counts(self, counts: np.ndarray) -> PairCounts:
        self.counts, self.most = counts, np.zeros(len(self.taken), np.int64)
        np.maximum.at(self.most, self.pairs >> self.bits, counts)
        return self


FIRST_PASS = ("doc_id long, a binary, b binary, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pairs array<long>")


def _encoder(folder: str, bits: int):
    """Ids and groups of documents (doc_id, text); in other rows, distinct pairs."""
    def encode(batches):
        tools = Tokenizers(folder)
        names = [b"%d%s" % (i, s) for i in range(max(map(len, tools.lengths))) for s in (b",", b"|", b";")]
        held = np.zeros(0, np.int64)
        for batch in by_length(batches, PART):
            ids = tools.encode(batch.column(1).to_pylist())
            aligned = Aligned(*ids, tools.lengths)
            groups, links = aligned.groups_and_links()
            digests = [hashlib.sha256(w).hexdigest() if w else "" for w in aligned.written(names)]
            columns = [batch.column(0), *[pa.array([i.tobytes() for i in x], pa.binary()) for x in ids],
                       *[pa.array(np.diff(s)) for s in aligned.starts], pa.array(groups), pa.array(links),
                       pa.array(digests), pa.nulls(len(digests), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=FIRST_NAMES)
            held = np.union1d(held, aligned.links(bits)[1])
            if len(held) > HELD:
                yield _pairs_row(held)
                held = held[:0]
        if len(held):
            yield _pairs_row(held)
    return encode


FIRST_NAMES = [c.split()[0] for c in FIRST_PASS.split(", ")]


def _pairs_row(pairs: np.ndarray) -> pa.RecordBatch:
    types = [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string()]
    return pa.RecordBatch.from_arrays(
        [*[pa.nulls(1, t) for t in types], pa.array([pairs], pa.list_(pa.int64()))], names=FIRST_NAMES)


def _hash_part(table: pa.Table) -> pa.Table:
    pairs = table.column("pair").to_numpy()
    levels = hash_levels(pairs)
    return pa.table({"part": table.column("part")[:1], "pairs": pa.array([pairs.tobytes()], pa.binary()),
                     "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary()))})


def _realigned(batches, lengths):
    """Batches whose second and third columns hold ids, with their groups."""
    for batch in by_length(batches, PART):
        ids = [[np.frombuffer(x, np.uint32) for x in batch.column(i).to_pylist()] for i in (1, 2)]
        yield batch, Aligned(*ids, lengths)


def _counter(table, lengths):
    """The counts of a task's documents, as one vector."""
    def count(batches):
        held = PairCounts(**table.value)
        counts = np.zeros(len(held.pairs), np.int32)
        for _, aligned in _realigned(batches, lengths):
            np.add.at(counts, held.numbers(aligned.links(held.bits, held.taken)[1]), 1)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])
    return count


def _scorer(table, lengths):
    """Add the links whose count is their first id's highest, and all counts."""
    def score(batches):
        held = PairCounts(**table.value)
        for batch, aligned in _realigned(batches, lengths):
            document, pairs, times = aligned.links(held.bits, held.taken)
            counts = held.counts[held.numbers(pairs)]
            total, best = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(total, document, times * counts)
            np.add.at(best, document, times * (counts == held.most[pairs >> held.bits]))
            columns = batch.columns[:-2] + [pa.array(batch.column(i).to_numpy() + x)
                                            for i, x in ((-2, best), (-1, total))]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return score


def align(docs: DataFrame, folder: str) -> DataFrame:
    """Alignment of each row's ``text`` by the tokenizers in ``folder``.

    Returns ``doc_id, a, b`` (ids as little-endian 32-bit integers), ``n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256``.  ``n_best`` counts the
    links whose pair is linked in as many documents as any of its first id,
    ``count_sum`` adds up the documents that link each link's pair.  Null and
    empty texts, and those that the tokenizers change, have no tokens.  Repeated
    rows count each time; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    lengths = Tokenizers(folder).lengths
    bits = int(max(map(len, lengths))).bit_length()
    first = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(_encoder(folder, bits), FIRST_PASS), compression="zstd")
    pairs = first.where("pairs is not null").select(F.explode("pairs").alias("pair")).distinct()
    hashed = stored(pairs.withColumn("part", F.shiftright("pair", bits) % PARTS).groupBy("part")
                    .applyInArrow(_hash_part, "part long, pairs binary, levels array<binary>"))

    out = first.where("pairs is null").select(
        "doc_id", "a", "b", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for parts in _within_bound(hashed):
        rows = hashed.where(F.col("part").isin(parts)).collect()
        table = PairCounts.of({r.part: [np.frombuffer(x, np.uint64) for x in r.levels] for r in rows},
                              {r.part: np.frombuffer(r.pairs, np.int64) for r in rows}, bits, len(lengths[0]))
        shared = spark.sparkContext.broadcast(vars(table))
        counts = (out.select("doc_id", "a", "b").mapInArrow(_counter(shared, lengths), "counts binary").rdd
                  .map(lambda row: np.frombuffer(row[0], np.int32).astype(np.int64)).treeReduce(lambda x, y: x + y))
        shared = spark.sparkContext.broadcast(vars(table.with_counts(counts)))
        out = out.mapInArrow(_scorer(shared, lengths), out.schema)
    return out


def _within_bound(hashed: DataFrame) -> list[list[int]]:
    """The parts, put together as far as their pairs may be held at once."""
    runs, held = [], MOST_PAIRS
    for part, size in hashed.select("part", F.octet_length("pairs") / 8).orderBy("part").collect():
        if held + size > MOST_PAIRS:
            runs.append([])
            held = 0
        runs[-1].append(part)
        held += size
    return runs


def document_alignments(spark: SparkSession, location: str) -> DataFrame:
    """How every document's tokens correspond between the two tokenizers."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return align(docs, os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


ship_by_value(__name__)
