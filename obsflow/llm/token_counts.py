"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists all vocabulary pieces in a word.  For each
position the best path's score and its number of pieces are carried forward;
no path is kept, and no position further back than the longest piece.  On equal scores the piece that starts first wins, as in the
``tokenizers`` library, and neighbouring unknown characters are one token.
"""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from obsflow.functions.shipping import ship_by_value

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 1 << 18       # words that a task remembers before it starts anew,
MEMO_LETTERS = 64          # each of so many letters at most


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class TokenCounter(dict):
    """Number of tokens by word; a word starts with the space mark."""

    def __init__(self, vocabulary: list[tuple[str, float]], unknown: int = 0) -> None:
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(vocabulary):
            if piece:
                self.pieces.add_word(piece, (len(piece), score, i == unknown))
        self.pieces.make_automaton()
        self.room = 1 + max(len(piece) for piece, _ in vocabulary)
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        matches = self.pieces.iter(word)  # by their last letter
        match = next(matches, None)
        best = [(0.0, 0, False)] * self.room
        for end in range(1, len(word) + 1):
            found = []
            while match and match[0] == end - 1:
                length, score, unknown = match[1]
                found.append((end - length, score, unknown))
                match = next(matches, None)
            found.sort()
            if not found or found[-1][0] != end - 1:
                found.append((end - 1, self.unknown, True))
            top = None
            for start, score, unknown in found:
                before, count, after_unknown = best[start % self.room]
                if top is None or before + score > top[0]:
                    top = before + score, count + (not (unknown and after_unknown)), unknown
            best[end % self.room] = top
        count = best[len(word) % self.room][1]
        if len(word) <= MEMO_LETTERS:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        if not text:
            return 0
        first, *words = text.replace(SPACE, " ").split(" ")
        # A text that starts with a space gets no further mark in front.
        counted = sum(map(self.__getitem__, [SPACE + w for w in words]))
        return counted + (self[SPACE + first] if first else 0)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text; none for null and empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{location}/documents.parquet"), read_vocabulary(path))


ship_by_value(__name__)
