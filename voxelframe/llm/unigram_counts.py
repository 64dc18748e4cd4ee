"""Counts the tokens of a unigram tokenizer without making them.

A unigram tokenizer cuts a text into the vocabulary pieces of the highest total score. For a count,
the best score and the number of pieces at each position are enough. An Aho-Corasick automaton finds
all pieces that end at each character in one pass; ties go to the longer last piece, as in the
tokenizer. Blanks start a new word there, so each distinct word is worked out once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table
from voxelframe.llm.text import Words, text_slices
from voxelframe.llm.word_cache import WordCache

BLANK = "▁"
#: How far below the lowest score a character without a piece lies.
UNKNOWN_PENALTY = 10.0


@dataclass
class UnigramCounter:
    """A vocabulary of (piece, score); characters in no piece are counted by their UTF-8 bytes."""

    vocabulary: list[tuple[str, float]]
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "_automaton": None}

    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for piece, score in self.vocabulary:
                self._automaton.add_word(piece, (len(piece), score))
            self._automaton.make_automaton()
            self._single = {p for p, _ in self.vocabulary if len(p) == 1}
            self._unknown = min(s for _, s in self.vocabulary) - UNKNOWN_PENALTY
        return self._automaton

    def count_word(self, word: str) -> int:
        """Pieces of the best cut of a text that is not cut at blanks."""
        automaton = self.automaton()
        best, pieces = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for end, (length, score) in automaton.iter(word) if all(c in self._single for c in word) else self._with_unknown(word):
            start = end + 1 - length
            total = best[start] + score
            if total > best[end + 1]:
                best[end + 1] = total
                pieces[end + 1] = pieces[start] + (1 if score > self._unknown else len(word[end].encode()))
        return pieces[-1]

    def _with_unknown(self, word: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """The automaton's matches, with one for each character that is no piece by itself."""
        extra = [(i, (1, self._unknown)) for i, c in enumerate(word) if c not in self._single]
        # By end, then longest first: the order in which the tokenizer settles ties.
        return iter(sorted([*self.automaton().iter(word), *extra], key=lambda m: (m[0], -m[1][0])))


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model with log-probabilities by Zipf's law over their order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), -math.log(i + 3)) for i in range(model.get_piece_size())]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each whole text under a unigram tokenizer.

    Blanks are part of the word that follows; a text has one in front. Null and empty texts have 0
    tokens. A column of that name is overwritten; all other columns and rows, repeated ones too, pass
    unchanged. An empty table gives an empty result.

    The vocabulary must hold no piece with a line break.
    """
    docs = docs.drop("n_tokens")
    names, counter = docs.columns, UnigramCounter(vocabulary)
    blank = BLANK.encode()

    def lengths(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [counter.count_word(w.decode("utf-8", "replace").replace(" ", BLANK)) for w in words]
        return np.array(found, dtype=np.uint32), np.ones(len(found), dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(lengths)
        for batch in batches:
            for part, texts in text_slices(batch):
                breaks = np.array([t.count(b"\n") for t in texts])
                # A break is in no piece and parts words as it is; a blank parts them and stays in front.
                plain = [t.replace(blank, b" ") for t in texts]
                plain = [(b"" if t[:1] in (b"", b" ") else b" ") + t for t in plain]
                tokens, begin = cache.values(Words([t.replace(b" ", b"\n ") for t in plain], spaces=b"\n"))
                total = np.concatenate(([0], np.cumsum(tokens, dtype=np.int64)))
                found = total[begin[1:]] - total[begin[:-1]] + breaks
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*names, "n_tokens"])

    return docs.mapInArrow(count, docs.select("*", F.lit(0).cast("long").alias("n_tokens")).schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count; pieces come from ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    vocabulary = zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(documents_table(spark, folder).select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")
