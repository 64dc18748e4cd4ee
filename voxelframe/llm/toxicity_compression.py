"""Finds toxic documents by how well two zstandard dictionaries compress their windows.

One dictionary is made from toxic text, the other from ordinary text. A dictionary holds what recurs
in the text of its class and is rare in the other: whole words and word beginnings. A window of a few
words is compressed with each; where the toxic dictionary saves bytes over the ordinary one, the
window speaks for toxicity. Both thresholds, for a window's bytes and for a document's sum, are
calibrated on the labelled sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.labelled import fold, labelled_texts
from voxelframe.llm.storage import documents_table
from voxelframe.llm.text import text_slices

WINDOW_WORDS = 8
#: Shortest match that the compressor looks for, and so the shortest segment in a dictionary, in bytes.
SEGMENT_BYTES = 6
#: Ends both dictionaries and every window, so that each window has a match and pays for its headers.
ANCHOR = bytes(range(1, 32))
_NO_LETTERS = re.compile(r"[\W\d_]+")


def words_of(text: str) -> list[str]:
    return _NO_LETTERS.sub(" ", text.lower()).split()


def windows(text: str) -> list[bytes]:
    """The words of a text, lower-cased and without marks or digits, ``WINDOW_WORDS`` at a time."""
    words = words_of(text)
    return [f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode() + ANCHOR for i in range(0, len(words), WINDOW_WORDS)]


def _segments(word: str) -> list[str]:
    """A word with its blanks, and its beginnings from ``SEGMENT_BYTES`` up to 10 characters."""
    padded = f" {word} "
    return [s for k in (*range(4, min(10, len(padded))), len(padded)) if len((s := padded[:k]).encode()) >= SEGMENT_BYTES]


def segment_counts(texts: list[str], only: set[str] | None = None) -> tuple[Counter, int]:
    """In how many distinct lines each segment occurs, and the number of lines; copies count once."""
    lines = {line for text in texts for line in text.split("\n")}
    found: Counter = Counter()
    for line in lines:
        own = {s for word in set(words_of(line)) for s in _segments(word)}
        found.update(own if only is None else own & only)
    return found, len(lines)


def train_dictionary(own: tuple[Counter, int], other: tuple[Counter, int], odds: float = 4.0, surely: float = 6.0) -> bytes:
    """What recurs in the lines of one class and is at least ``odds`` times rarer in the other's.

    ``surely`` is how many standard errors its count must lie above the other class's rate. Of a
    word's beginnings the shortest goes in that tells the classes apart about as surely as the best.
    """
    (counts, lines), (others, other_lines) = own, other
    surplus: dict[str, float] = {}
    for s, n in counts.items():
        expected = (others[s] + 2) * lines / other_lines
        if n >= odds * expected and (over := (n - expected) / (expected + n / 4) ** 0.5) >= surely:
            surplus[s] = over
    best = dict(surplus)
    for s in sorted(surplus, key=len, reverse=True):
        if (shorter := s[:-1]) in best:
            best[shorter] = max(best[shorter], best[s])
    chosen: list[str] = []
    for s in sorted(surplus, key=lambda s: (len(s), s)):
        if surplus[s] >= 0.8 * best[s] and not any(s.startswith(c) for c in chosen):
            chosen.append(s)
    return "".join(sorted(chosen, key=surplus.__getitem__)).encode()


@dataclass
class CompressionModel:
    """Both dictionaries, the bytes a window must save, and the document's middle and slope."""

    toxic: bytes
    ordinary: bytes
    window_bytes: int = 2
    middle: float = 1.0
    slope: float = 1.0
    _pair: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_pair": []}

    def _compressors(self) -> list:
        if not self._pair:
            import zstandard as zstd

            # The fast strategy with a target length leaves literals as they are: only matches save bytes.
            how = zstd.ZstdCompressionParameters(
                strategy=zstd.STRATEGY_FAST, min_match=SEGMENT_BYTES, target_length=1, window_log=14, hash_log=12, chain_log=12,
                search_log=1, write_content_size=False, write_checksum=False, write_dict_id=False)
            for content in (self.ordinary, self.toxic):
                dictionary = zstd.ZstdCompressionDict(content + ANCHOR, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(compression_params=how)
                self._pair.append(zstd.ZstdCompressor(dict_data=dictionary, compression_params=how).compress)
        return self._pair

    def savings(self, text: str) -> list[int]:
        ordinary, toxic = self._compressors()
        return [len(ordinary(w)) - len(toxic(w)) for w in windows(text)]

    def evidence(self, savings: list[int]) -> float:
        """Bytes saved in windows past the threshold, damped for long texts, where chance finds some."""
        return sum(s for s in savings if s >= self.window_bytes) / (1 + len(savings) / 40) ** 0.5

    def score(self, text: str) -> float:
        return float(0.5 * (1 + np.tanh(0.5 * self.slope * (self.evidence(self.savings(text)) - self.middle))))


def train(texts: list[str], labels: list[int]) -> CompressionModel:
    """Make both dictionaries and calibrate both thresholds for the best balanced accuracy.

    Without both labels the dictionaries are empty and every document scores below 0.5.
    """
    toxic = segment_counts([t for t, y in zip(texts, labels) if y])
    ordinary = segment_counts([t for t, y in zip(texts, labels) if not y])
    if not toxic[1] or not ordinary[1]:
        return CompressionModel(b"", b"")
    model = CompressionModel(train_dictionary(toxic, ordinary), train_dictionary(ordinary, toxic))
    y, saved = np.array(labels), [model.savings(t) for t in texts]
    best = -1.0
    for window_bytes in range(1, 7):
        model.window_bytes = window_bytes
        e = np.array([model.evidence(s) for s in saved])
        for middle in np.unique(np.round(e, 1)) + 0.05:
            over = e >= middle
            accuracy = over[y == 1].mean() + (~over[y == 0]).mean()
            if accuracy > best:
                best, chosen = accuracy, (window_bytes, float(middle))
    model.window_bytes, model.middle = chosen
    return model


def score_toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with ``toxicity_score`` between 0 and 1, higher for toxic text; 0.5 is the calibrated threshold.

    Reads ``text`` alone, whole. Null texts and texts without letters have no windows and share the
    lowest score. A column of that name is overwritten; all other columns and rows, repeated ones
    too, pass unchanged. An empty table gives an empty result.
    """
    docs = docs.drop("toxicity_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                found = [model.score(t.decode("utf-8", "replace")) for t in texts]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], [*names, "toxicity_score"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("toxicity_score")).schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; documents of fold 0 of 5 are held out from training."""
    docs = documents_table(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train(*labelled_texts(docs, labels.where(fold(F.col("doc_id"), 5) != 0), per_class=2000))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))
