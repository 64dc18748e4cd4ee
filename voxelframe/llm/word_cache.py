"""A bounded memo for integer lists that depend on one word alone, such as token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from voxelframe.llm.text import Words


class WordCache:
    """Keeps what ``compute`` returned for the words met so far, in flat arrays sorted by word hash.

    ``compute`` takes distinct words and returns all their values in one array, with the number of
    values of each word. At ``size`` words the memo starts afresh. Words are told apart by 64-bit
    hashes: among a million words kept, a new word meets a wrong entry once in 10^13 look-ups.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], size: int = 2_000_000):
        self.compute, self.size = compute, size
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.pool, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """``hashes`` ascend and none is known yet."""
        values, lengths = self.compute(words)
        if self.used + len(values) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(values), dtype=np.uint32)])
        self.pool[self.used : self.used + len(values)] = values
        at = np.searchsorted(self.hashes, hashes)
        begins = self.used + np.cumsum(lengths) - lengths
        self.hashes, self.begins, self.lengths = (
            np.insert(self.hashes, at, hashes), np.insert(self.begins, at, begins), np.insert(self.lengths, at, lengths))
        self.used += len(values)

    def values(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All values of a slice's words in order, and where those of each text begin (and the last ends)."""
        distinct, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.size:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            data, who = words.data.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b] for a, b in zip(words.starts[who].tolist(), words.ends[who].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        length = self.lengths[at][place]
        total = np.concatenate(([0], np.cumsum(length)))
        flat = self.pool[np.repeat(self.begins[at][place] - total[:-1], length) + np.arange(total[-1])]
        return flat, total[words.first]
