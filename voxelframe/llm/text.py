"""Words, shingles and their hashes over whole Arrow batches, for tasks that read document texts.

Texts are handled as UTF-8 bytes in one buffer per slice of a batch, so numpy sees a few long
arrays instead of one small array per document, and memory follows ``SLICE_BYTES``, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that are worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of about ``SLICE_BYTES`` of text; null texts become empty ones."""
    texts = [t or b"" for t in batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()]
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, size = i + 1, 0


class Words:
    """The words of several texts: maximal runs of bytes other than ``spaces`` (which has \\n in it).

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[k]:first[k + 1]`` are the words
    of text k. With ``lower``, A-Z are lower-cased first (other letters keep their case).
    """

    def __init__(self, texts: list[bytes], lower: bool = False, spaces: bytes = SPACES):
        joined = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        word = np.concatenate(([False], ~np.isin(np.arange(256), list(spaces))[self.data]))
        edges = np.flatnonzero(word[1:] != word[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word: a polynomial over its bytes, mixed with its length."""
        if not len(self.starts):
            return np.zeros(0, dtype=_U64)
        n = len(self.data)
        power = np.empty(n, dtype=_U64)
        power[0] = 1
        power[1:] = _BASE
        np.multiply.accumulate(power, out=power)
        total = np.zeros(n + 1, dtype=_U64)
        np.cumsum(_BYTE_CODE[self.data] * power, out=total[1:])
        power[1:] = _BASE_INVERSE
        np.multiply.accumulate(power, out=power)
        value = (total[self.ends] - total[self.starts]) * power[self.starts]
        return mix(value + (self.ends - self.starts).astype(_U64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words; fewer words make one run of them all."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    total = np.full(n - width + 1, width, dtype=_U64)
    for k in range(width):
        total = total * _U64(0xD6E8FEB86659FD93) + words[k : n - width + 1 + k]
    return mix(total)
