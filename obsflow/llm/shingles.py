"""Sets of word shingles as 64-bit hashes, computed in numpy."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow.compute as pc

from obsflow.functions.shipping import ship_by_value

SHINGLE = 5
PART = 1 << 22   # bytes of text that a task turns into shingles at once, or one text
PIECE = 1 << 18  # bytes hashed at once; longer only where a single word is


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def by_length(batches, size: int | None = None):
    """Cut batches whose second column holds texts into parts of few bytes.

    What is made of a part is several times its size, so a task's memory
    follows its longest text, not the number of rows in a batch.
    """
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // (size or PART)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in itertools.pairwise(cuts):
            if start < end:
                yield batch.slice(start, end - start)


class ShingleHasher:
    """Hashes the words of UTF-8 texts, A-Z lower-cased, and their shingles.

    Words are runs of bytes other than ASCII white space.  A word's hash is a
    polynomial in its bytes, taken from running sums over the text.
    """

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self.bytes = scramble(codes + np.uint64(0x9E3779B97F4A7C15))
        self.space = np.isin(np.arange(256), [32, *range(9, 14)])
        self.weights = scramble(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
        self._grow(PIECE)

    def _grow(self, n: int) -> None:
        base = 0x5851F42D4C957F2D
        self.power = np.cumprod(np.full(n, base, np.uint64))
        self.inverse = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))

    def _piece(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.power):
            self._grow(len(data))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], self.space[data], [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64),
                               np.cumsum(self.bytes[data] * self.power[:len(data)])))
        return scramble((sums[ends] - sums[starts]) * self.inverse[starts])

    def words(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        found, at = [], 0
        while at < len(data):
            end = at + PIECE
            while end < len(data) and not self.space[data[end]]:
                end += 1
            found.append(self._piece(data[at:end]))
            at = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def shingles(self, text: bytes | None) -> np.ndarray:
        """The sorted distinct shingles; a shorter text is one as a whole."""
        words = self.words(text or b"")
        if not len(words):
            return words
        width = min(SHINGLE, len(words))
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for i in range(width):
            total += words[i:i + count] * self.weights[i]
        return np.unique(scramble(total))


ship_by_value(__name__)
