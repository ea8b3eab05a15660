"""Byte-pair encoding with a transducer lexicon of frequent words.

Words are counted over the corpus, and the most frequent ones are encoded once
and compiled into a minimal acyclic transducer: words share their first and
last states, and the outputs along a word's arcs sum to its number, which
points to its ids.  Executors memory-map the file.  Every other word is merged
exactly, so the lexicon changes the speed and never the ids.

The tokenizer file must hold a byte-level BPE model that marks word ends,
lower-cases, and drops white space; results equal those of ``tokenizers``.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import struct
import unicodedata
import uuid
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.shared import shared_folder, stored

TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 1 << 15    # capacity of the transducer
CLASSES = 8                # of word counts, per doubling
LONG_WORD = 100            # letters from which pairs are kept in a heap
NO_PAIR = 1 << 62
MEMO_WORDS = 1 << 17       # words that a task counts before it passes them on
MEMO_PIECES = 1 << 19      # encoded pieces that a task remembers before it starts anew,
MEMO_LETTERS = 1 << 23     # and their letters
BATCH_BYTES = 1 << 20


class WordBpe:
    """Splits texts into words and merges words by the tokenizer's ranks."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model = spec["model"]
        self.vocab = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Rank and merged id of a pair in one integer, so that the least is the best.
        self.pairs = {(self.vocab[a], self.vocab[b]): rank << 32 | self.vocab[a + b]
                      for rank, (a, b) in enumerate(model["merges"])}
        split = pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        # In texts up to this code point, words are found within pieces between
        # white space, by a pattern with its letters and numbers written out.
        known = [chr(c) for c in range(0x500)]
        kind = {k: regex.escape("".join(c for c in known if regex.match(k, c)))
                for k in (r"\s", r"\p{L}", r"\p{N}")}
        for name, letters in kind.items():
            split = split.replace(name, letters)
        self.word = re.compile(split.replace("[[", "[").replace("]]", "]"))
        self.unusual = re.compile("[^\x00-\x1b\x20-\u0239\u0250-\u04ff]")
        # The library reads the rest of the file without the vocabulary.
        rest = {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.normalizer = tokenizers.Tokenizer.from_str(json.dumps(spec | rest)).normalizer
        self.splitter = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Bytes stand for themselves where printable, else for code points
        # from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        keys = np.array([a << 20 | b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        values = np.fromiter(self.pairs.values(), np.int64, len(keys))[order]
        self.pair_keys, self.pair_ranks, self.pair_merged = keys[order], values >> 32, values & 0xFFFFFFFF
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        self.inner = np.array([self.vocab[c] for c in letters], np.int64)
        self.last = np.array([self.vocab[c + self.end] for c in letters], np.int64)

    def pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded alone: no word spans two of them."""
        if "<|" in text:
            return [w for i, part in enumerate(self.marks.split(text))
                    for w in ([part] if i % 2 else self._words(part))]
        # Letters and marks in the usual range can compose to letters beyond it.
        composed = text if text.isascii() else unicodedata.normalize("NFC", text)
        if self.unusual.search(composed):
            return self._words(text)
        if not text.isascii():
            # Lower-casing letter by letter: no final form of the letter sigma.
            composed = composed.replace("Σ", "σ")
        return composed.lower().split()

    def _words(self, text: str) -> list[str]:
        """Words by the library itself: what a letter is depends on its version."""
        lower = self.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(lower)]

    def words(self, piece: str) -> list[str]:
        """The words of a piece; special tokens and words stay whole."""
        if piece in self.special or self.unusual.search(piece):
            return [piece]
        return self.word.findall(piece)

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Ids of each word as bytes: its best-ranked pair is merged first.

        All words take one step at a time together, the leftmost pair on ties.
        """
        done: list[bytes] = [b""] * len(words)
        coded = [w.encode() for w in words]
        long = [i for i, w in enumerate(coded) if len(w) > LONG_WORD or words[i] in self.special]
        for i in long:
            word = [self.special[words[i]]] if words[i] in self.special else self._merge_long(
                [*self.inner[np.frombuffer(coded[i][:-1], np.uint8)].tolist(), int(self.last[coded[i][-1]])])
            done[i], coded[i] = array("I", word).tobytes(), b""
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        numbers = np.flatnonzero(sizes)
        data = np.frombuffer(b"".join(coded), np.uint8)
        sizes = sizes[numbers]
        ids, ends = self.inner[data], np.cumsum(sizes)
        ids[ends - 1] = self.last[data[ends - 1]]
        while len(numbers):
            best = np.full(len(ids), NO_PAIR)
            pairs = ids[:-1] << 20 | ids[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
            found = np.flatnonzero(self.pair_keys[at] == pairs)
            best[found] = self.pair_ranks[at[found]] << 32 | found
            best[ends - 1] = NO_PAIR
            least = np.minimum.reduceat(best, ends - sizes)
            merging = least < NO_PAIR
            for number, end, size in zip(numbers[~merging].tolist(), ends[~merging].tolist(),
                                         sizes[~merging].tolist(), strict=True):
                done[number] = ids[end - size:end].astype("<u4").tobytes()
            left = least[merging] & 0xFFFFFFFF
            ids[left] = self.pair_merged[at[left]]
            keep = np.repeat(merging, sizes)
            keep[left + 1] = False
            ids, numbers, sizes = ids[keep], numbers[merging], sizes[merging] - 1
            ends = np.cumsum(sizes)
        return done

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one word with a heap of pairs, in little more than linear time."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(self.pairs[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.pairs]
        heapq.heapify(heap)
        while heap:
            least, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = least & 0xFFFFFFFF, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := (ids[k], ids[after[k]])) in self.pairs:
                    heapq.heappush(heap, (self.pairs[p], k, p))
        return [i for i in ids if i >= 0]


def read_tokens(text: str) -> dict[int, str]:
    """The token of each id in a tokenizer file, special ones included."""
    spec = json.loads(text)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """A minimal acyclic transducer from words to their ids, as one file.

    Words are added in order.  A state is final once the next word leaves it;
    then an equal one (same arcs, same targets) replaces it if there is any.
    """
    ordered = sorted(w for w in entries if w)
    known: dict[tuple, int] = {}
    states: list[tuple] = []         # (accepts, arcs); targets come first
    sizes: list[int] = []            # words that a state's part holds

    def settle(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(key[0] + sum(sizes[t] for _, t in key[1]))
        return known[key]

    path, last = [[False, []]], b""
    for word in [*ordered, b""]:
        shared = len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            target = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], target))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = bool(word)
        last = word
    settle(path[0])

    arcs, targets, skips = [], [], []
    for state, (accepts, leaving) in enumerate(states):
        before = int(accepts)
        for label, target in leaving:
            arcs.append(state << 8 | label)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    offsets = np.cumsum([0, *(len(entries[w]) // 4 for w in ordered)])
    parts = [np.array(x, "<u4").tobytes() for x in (
        arcs, targets, skips, [accepts for accepts, _ in states], offsets)]
    return struct.pack("<5Q", *map(len, parts)) + b"".join(parts) + b"".join(entries[w] for w in ordered)


class Lexicon:
    """Looks words up in a memory-mapped transducer."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        at, tables = struct.calcsize("<5Q"), []
        for length in struct.unpack_from("<5Q", self.file):
            tables.append(np.frombuffer(self.file, "<u4", length // 4, at))
            at += length
        self.arcs, self.targets, self.skips, self.accepts, self.offsets = tables
        self.ids_at = at

    def find_all(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word, or none where the lexicon lacks it.

        All words walk the states together, one byte at a time.
        """
        found: list[bytes | None] = [None] * len(words)
        if not len(self.arcs):
            return found
        coded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        data = np.frombuffer(b"".join(coded) + b"\0", np.uint8)
        starts = np.cumsum(sizes) - sizes
        on, depth = np.arange(len(words)), 0
        state = np.full(len(words), len(self.accepts) - 1, np.uint32)
        number = np.zeros(len(words), np.int64)
        while len(on):
            ended = sizes[on] == depth
            for i, n in zip(on[ended & (self.accepts[state] > 0)].tolist(),
                            number[ended & (self.accepts[state] > 0)].tolist(), strict=True):
                found[i] = self.file[self.ids_at + 4 * int(self.offsets[n]):self.ids_at + 4 * int(self.offsets[n + 1])]
            key = state << np.uint32(8) | data[np.minimum(starts[on] + depth, len(data) - 1)]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            goes = ~ended & (self.arcs[arc] == key)
            arc = arc[goes]
            on, state, number, depth = on[goes], self.targets[arc], number[goes] + self.skips[arc], depth + 1
        return found


class Encoder:
    """Encodes texts; ids of pieces are kept, as most occur again."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon) -> None:
        self.bpe, self.lexicon, self.pieces, self.letters = bpe, lexicon, {}, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self.bpe.pieces(t) for t in texts]
        if len(self.pieces) > MEMO_PIECES or self.letters > MEMO_LETTERS:
            self.pieces, self.letters = {}, 0
        new = {p: self.bpe.words(p) for p in set().union(*split).difference(self.pieces)}
        self.letters += sum(map(len, new))
        words = list(set().union(*new.values()))
        ids = dict(zip(words, self.lexicon.find_all(words), strict=True))
        unseen = [w for w, found in ids.items() if found is None]
        ids.update(zip(unseen, self.bpe.merge_all(unseen), strict=True))
        for piece, parts in new.items():
            self.pieces[piece] = b"".join([ids[w] for w in parts])
        return [b"".join(map(self.pieces.__getitem__, s)) for s in split]


def _sliced(batch: pa.RecordBatch, column: str, convert, kind: pa.DataType):
    """``batch`` with one column converted, in slices of bounded size."""
    at = batch.schema.get_field_index(column)
    field, waiting, start, size = pa.field(column, kind), [], 0, 0
    for i, value in enumerate(batch.column(at)):
        waiting.append(value.as_py())
        size += len(waiting[-1] or "")
        if size >= BATCH_BYTES or i == len(batch) - 1:
            yield batch.slice(start, len(waiting)).set_column(at, field, pa.array(convert(waiting), kind))
            waiting, start, size = [], i + 1, 0


def count_words(docs: DataFrame, spec) -> DataFrame:
    """``word, n``: how often each word occurs in all texts."""
    def count(batches):
        bpe, counts = WordBpe(spec.value), Counter()

        def rows():
            words = Counter()
            for piece, n in counts.items():
                for word in bpe.words(piece):
                    words[word] += n
            return pa.RecordBatch.from_pydict({"word": [*words], "n": [*words.values()]},
                                              pa.schema([("word", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for text in batch.column(0):
                counts.update(bpe.pieces(text.as_py() or ""))
                if len(counts) > MEMO_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, words: int) -> DataFrame:
    """The most frequent of the words ``word, n``, ``words`` at most.

    Counts are put into a few hundred classes.  Whole classes are taken from
    the highest on, as long as they fit, so no task has to sort or send words
    that others outdo.
    """
    kind = F.floor(F.log2("n") * CLASSES).cast("int")
    total, least = 0, None
    for row in sorted(counts.groupBy(kind.alias("kind")).count().collect(), reverse=True):
        total += row["count"]
        if total > words:
            break
        least = row.kind
    return counts.where(kind >= F.lit(least)).select("word")


def publish_lexicon(docs: DataFrame, spec, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs`` and hand the file to executors.

    At most ``words`` words reach the driver.  Spark copies the file from the
    shared folder to every executor, also to ones that start later.
    """
    spark, bpe = docs.sparkSession, WordBpe(spec.value)
    top = sorted(row.word for row in most_frequent(stored(count_words(docs, spec)), words).collect())
    data = compile_lexicon({w.encode(): ids for w, ids in zip(top, bpe.merge_all(top), strict=True)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    folder = shared_folder(spark)
    files, path = pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                            else f"file://{folder}")
    files.create_dir(path)
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _encoded(batches, spec, name: str):
    encoder = Encoder(WordBpe(spec.value), Lexicon(SparkFiles.get(name)))
    for batch in batches:
        yield from _sliced(batch, "ids", lambda texts: encoder.encode([t or "" for t in texts]), pa.binary())


def _decoded(batches, tokens: dict[int, str]):
    token = tokens.__getitem__
    for batch in batches:
        yield from _sliced(batch, "decoded", lambda rows: [
            " ".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in rows], pa.string())


def _schema(df: DataFrame, **changed: str) -> str:
    return ", ".join(f"`{c}` {changed.get(c, kind)}" for c, kind in df.dtypes)


def _read(docs: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids as little-endian 32-bit integers.

    Whole texts are encoded; a null text has no ids.  Special tokens that
    stand in a text are encoded as such, and none are added.  A column
    ``ids`` of ``docs`` is replaced.
    """
    spec = _read(docs, tokenizer)
    name = publish_lexicon(docs, spec)
    renamed = docs.drop("ids").withColumnRenamed("text", "ids")
    return renamed.mapInArrow(lambda batches: _encoded(batches, spec, name), _schema(renamed, ids="binary"))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the tokens, separated by spaces.

    A column ``decoded`` of ``encoded`` is replaced.
    """
    spec = _read(encoded, tokenizer)
    wanted = encoded.withColumn("decoded", F.col("ids"))
    return wanted.mapInArrow(lambda batches: _decoded(batches, read_tokens(spec.value)), _schema(wanted, decoded="string"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """As ``decode`` of ``encode``, with both in one Python process for each task."""
    spec = _read(docs, tokenizer)
    name = publish_lexicon(docs, spec)

    def run(batches):
        encoded = _encoded(batches, spec, name)
        return _decoded((b.append_column("decoded", b.column("ids")) for b in encoded), read_tokens(spec.value))

    renamed = docs.drop("ids", "decoded").withColumnRenamed("text", "ids")
    return renamed.mapInArrow(run, f"{_schema(renamed, ids='binary')}, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    return round_trip(docs, tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode every document, one row each."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


ship_by_value(__name__)
