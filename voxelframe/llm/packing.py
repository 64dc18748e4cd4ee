"""Packs tokenized documents into training sequences of several context sizes.

Each task works through its documents in blocks. A document is cut into full windows of the longest
context; what remains goes to the smallest context tier that holds it. Tiers are packed from the
longest down: a window opens with the largest waiting piece of its tier, and the gap behind it is
filled from the shorter tiers, largest fitting piece first, then with a cut piece. So every window
is full, except one at the end of each task. Windows are dealt into step groups of equal token counts.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table
from voxelframe.llm.text import Words, text_slices
from voxelframe.llm.word_cache import WordCache

#: Context sizes in tokens, powers of two, ascending.
TIERS = (256, 512, 1024, 2048)
END_OF_DOCUMENT = 1
#: Tokens of remainders that wait at most before they are packed.
BLOCK_TOKENS = 1 << 21
#: Sequence numbers that one task can give out.
TASK_SEQUENCES = 1 << 40

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
                "context long, step_group long")


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that lower-case, drop white space and split off punctuation.

    Such a tokenizer never joins text across a blank, so the ids of a text are those of its words in
    order, and each distinct word is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordCache(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Plain ASCII letters are one piece for the model, with or without a full stop or comma behind them.

        All other words take the tokenizer's full way.
        """
        model = self.tokenizer.model
        marks = {mark: [t.id for t in model.tokenize(mark)] for mark in ("", ",", ".")}
        ids: list[list[int] | None] = []
        for word in words:
            stem = word[:-1] if word[-1:] in (b",", b".") else word
            plain = stem.isalpha()
            ids.append([t.id for t in model.tokenize(stem.lower().decode())] + marks[word[len(stem) :].decode()] if plain else None)
        rest = [i for i, own in enumerate(ids) if own is None]
        found = self.tokenizer.encode_batch_fast([words[i].decode("utf-8", "replace") for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, found):
            ids[i] = encoding.ids
        return np.array([t for own in ids for t in own], dtype=np.uint32), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian uint32 ids of each text."""
        ids, begins = self.words.values(Words(texts))
        cut = begins.tolist()
        return [ids[a:b].astype("<u4").tobytes() for a, b in zip(cut, cut[1:])]


class TierPacker:
    """Packs pieces (document number, start, length) into full windows of the given contexts."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.waiting: dict[int, list[tuple[int, int, int]]] = {t: [] for t in tiers}  # (length, document, start), ascending
        self.tokens = 0

    def add(self, document: int, start: int, length: int) -> None:
        tier = next(t for t in self.tiers if length <= t)
        insort(self.waiting[tier], (length, document, start))
        self.tokens += length

    def _take(self, room: int, below: int) -> tuple[int, int, int] | None:
        """The largest piece that fits from tiers up to ``below``, else a cut of the shortest one that is too long."""
        for tier in reversed([t for t in self.tiers if t <= below]):
            own = self.waiting[tier]
            at = bisect_right(own, (room, float("inf"))) - 1
            if at >= 0:
                return own.pop(at)
        for tier in self.tiers:
            if self.waiting[tier]:
                length, document, start = self.waiting[tier].pop(0)
                self.tokens -= length
                self.add(document, start + room, length - room)
                self.tokens += room
                return room, document, start
        return None

    def windows(self, last: bool = False) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """(context, pieces) of every window that can be filled; with ``last``, of the rest as well."""
        for tier in reversed(self.tiers):
            while self.waiting[tier] and (self.tokens >= tier or last and tier == self.tiers[0]):
                window, room = [], tier
                while room and (piece := self._take(room, tier)):
                    window.append(piece)
                    room -= piece[0]
                    self.tokens -= piece[0]
                yield tier, window
            if self.waiting[tier] and tier > self.tiers[0]:
                # Too few tokens are left for this context: the pieces go on in shorter ones.
                lower = self.tiers[self.tiers.index(tier) - 1]
                rest, self.waiting[tier] = self.waiting[tier], []
                for length, document, start in rest:
                    self.tokens -= length
                    for at in range(0, length, lower):
                        self.add(document, start + at, min(lower, length - at))


class StepGroups:
    """Deals windows into groups of ``size`` tokens each, whatever mix of contexts they have."""

    def __init__(self, size: int):
        self.size, self.room, self.next = size, {}, 0

    def group(self, context: int) -> int:
        fits = [g for g, left in self.room.items() if left >= context]
        group = min(fits, key=self.room.__getitem__) if fits else self.next
        self.next += not fits
        self.room[group] = self.room.get(group, self.size) - context
        if not self.room[group]:
            del self.room[group]
        return group


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = 1 << 16) -> DataFrame:
    """Pieces of documents with their places in training sequences.

    ``tokenizer`` is the file of a tokenizer whose words don't depend on their neighbours; every
    worker must be able to open it. A document's ids are followed by ``END_OF_DOCUMENT``. Returns one
    row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, ``context``
    (the length the sequence is padded to) and ``step_group``, whose sequences sum to ``step_tokens``
    ids (the last groups of a task may hold fewer).

    Null and empty texts have the end mark alone. Rows that repeat a ``doc_id``, or have none, are
    packed as documents of their own. An empty table gives no pieces. Other columns are left out.
    """
    longest = tiers[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        base = TaskContext.get().partitionId() * TASK_SEQUENCES
        packer, groups = TierPacker(tiers), StepGroups(step_tokens)
        held: dict[int, tuple] = {}  # number: (doc_id, ids) of documents with waiting pieces
        count = sequence = 0
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

        def rows(windows) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for context, window in windows:
                # A window that is short of its context can stop at a smaller tier.
                used = sum(p[0] for p in window)
                context = next(t for t in tiers if used <= t) if used < context else context
                context = context if used == context else longest
                group, offset = groups.group(context), 0
                for length, number, start in window:
                    doc_id, ids = held[number]
                    out.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4,
                                base + sequence, offset, context, base + group))
                    offset += length
                sequence += 1
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 5
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 9, kinds)], names)

        for batch in batches:
            for part, texts in text_slices(batch):
                full = []
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    held[count] = doc_id, ids + end
                    n = len(ids) // 4 + 1
                    whole = n - n % longest
                    full += [(longest, [(longest, count, at)]) for at in range(0, whole, longest)]
                    if n > whole:
                        packer.add(count, whole, n - whole)
                    count += 1
                yield rows(full)
                if packer.tokens >= BLOCK_TOKENS:
                    yield rows(packer.windows())
                waiting = {document for own in packer.waiting.values() for _, document, _ in own}
                held = {k: v for k, v in held.items() if k in waiting}
        yield rows(packer.windows(last=True))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of up to 2,048 tokens; ids are given as their checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = pack_documents(documents_table(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_group")
