"""Scores text quality by gated attention over the passages of a document.

Labels exist for whole documents, yet what marks a poor one may fill a single passage. So a document
is a bag of passages of 64 words. Each passage is encoded, a learned gate decides how much it counts,
and the weighted sum of the encodings is scored. Encoder, gate and scorer are trained together from
document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.labelled import fold, labelled_texts
from voxelframe.llm.storage import documents_table
from voxelframe.llm.text import Words, text_slices

PASSAGE_WORDS = 64
#: Byte classes whose shares describe a passage: single marks, then ranges of ASCII, then other bytes.
MARKS = b"#*$%&|<>!?.,;:'\"()[]{}/\\=_-+@~"
BYTE_CLASSES = len(MARKS) + 5
WORD_BUCKETS = 64
FEATURES = BYTE_CLASSES + WORD_BUCKETS + 5

_CLASS = np.full(256, len(MARKS), dtype=np.int64)
_CLASS[[*range(ord("a"), ord("z") + 1)]] = len(MARKS) + 1
_CLASS[[*range(ord("A"), ord("Z") + 1)]] = len(MARKS) + 2
_CLASS[[*range(ord("0"), ord("9") + 1)]] = len(MARKS) + 3
_CLASS[128:] = len(MARKS) + 4
_CLASS[list(MARKS)] = np.arange(len(MARKS))


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of every passage, and where the passages of each text begin (and the last end).

    A text without words has one passage of zeros.
    """
    words = Words(texts)
    per_text = np.diff(words.first)
    count = np.maximum(1, -(-per_text // PASSAGE_WORDS))
    begin = np.concatenate(([0], np.cumsum(count)))
    n = len(words.starts)
    inside = np.arange(n) - np.repeat(words.first[:-1], per_text)
    home = np.repeat(begin[:-1], per_text) + inside // PASSAGE_WORDS
    length = words.ends - words.starts
    out = np.zeros((begin[-1], FEATURES))
    if not n:
        return out, begin

    byte_home = np.repeat(home, length)
    byte_at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(words.starts, length)
    kinds = np.bincount(byte_home * BYTE_CLASSES + _CLASS[words.data[byte_at]], minlength=begin[-1] * BYTE_CLASSES)
    kinds = kinds.reshape(-1, BYTE_CLASSES)
    hashes = words.hashes()
    buckets = np.bincount(home * WORD_BUCKETS + (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64),
                          minlength=begin[-1] * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    size = np.maximum(1, np.bincount(home, minlength=begin[-1]))
    same = np.zeros((3, n))
    for back in (1, 2, 3):
        same[back - 1, back:] = (hashes[back:] == hashes[:-back]) & (inside[back:] >= back)
    out[:, :BYTE_CLASSES] = np.sqrt(kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True)))
    out[:, BYTE_CLASSES : BYTE_CLASSES + WORD_BUCKETS] = np.sqrt(buckets / size[:, None])
    for k in range(3):
        out[:, -5 + k] = np.bincount(home, same[k], minlength=begin[-1]) / size
    out[:, -2] = np.log1p(np.bincount(home, length, minlength=begin[-1]) / size) / 3
    out[:, -1] = size / PASSAGE_WORDS
    return out, begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Encoder, gate and scorer weights; with a scorer of zeros every document scores 0.5."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, hidden: int = 32, gate: int = 16, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        spread = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
        return cls({"encode": spread(FEATURES, hidden), "shift": np.zeros(hidden), "tanh": spread(hidden, gate),
                    "open": spread(hidden, gate), "weigh": spread(gate), "score": np.zeros(hidden), "bias": np.zeros(1)})

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        w, bags = self.weights, np.diff(begin)
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, s = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["open"])
        a = (t * s) @ w["weigh"]
        e = np.exp(a - np.repeat(np.maximum.reduceat(a, begin[:-1]), bags))
        share = e / np.repeat(np.add.reduceat(e, begin[:-1]), bags)
        z = np.add.reduceat(share[:, None] * h, begin[:-1])
        return {"h": h, "t": t, "s": s, "share": share, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"][0])}

    def gradients(self, x: np.ndarray, begin: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w, bags, f = self.weights, np.diff(begin), self.forward(x, begin)
        d = (f["p"] - y) * importance / len(y)
        dz = np.repeat(d[:, None] * w["score"], bags, axis=0)
        pull = (dz * f["h"]).sum(axis=1)
        da = f["share"] * (pull - np.repeat(np.add.reduceat(f["share"] * pull, begin[:-1]), bags))
        dt = da[:, None] * w["weigh"] * f["s"] * (1 - f["t"] ** 2)
        ds = da[:, None] * w["weigh"] * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["share"][:, None] * dz + dt @ w["tanh"].T + ds @ w["open"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ dh, "shift": dh.sum(axis=0), "tanh": f["h"].T @ dt, "open": f["h"].T @ ds,
                "weigh": (f["t"] * f["s"]).T @ da, "score": f["z"].T @ d, "bias": np.array([d.sum()])}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.forward(*passages(texts))["p"]


def train(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 128, rate: float = 0.01, seed: int = 7) -> AttentionModel:
    """Fit by Adam on the logistic loss, each label weighing half. Without both labels, nothing is learned."""
    model, y = AttentionModel.untrained(seed=seed), np.array(labels, dtype=float)
    if not 0 < y.sum() < len(y):
        return model
    # A few texts at a time: passages() needs many times their size for a moment.
    parts = [passages([t.encode() for t in texts[i : i + 100]]) for i in range(0, len(texts), 100)]
    x, begin = np.concatenate([p for p, _ in parts]), np.concatenate(([0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))))
    importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    rng, step = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for bags in np.array_split(order, -(-len(y) // batch)):
            rows = np.concatenate([np.arange(begin[i], begin[i + 1]) for i in bags])
            cut = np.concatenate(([0], np.cumsum(begin[bags + 1] - begin[bags])))
            step += 1
            for k, g in model.gradients(x[rows], cut, y[bags], importance[bags]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``quality_score`` between 0 and 1, higher for better text.

    Reads ``text`` alone, whole. Null, empty and blank texts share one score, that of a passage
    without words. A column of that name is overwritten; all other columns and rows, repeated ones
    too, pass unchanged. An empty table gives an empty result.
    """
    docs = docs.drop("quality_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(texts))], [*names, "quality_score"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("quality_score")).schema)


def train_on_documents(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> AttentionModel:
    """Train on at most ``per_class`` labelled documents of either label; see ``labelled_texts``."""
    return train(*labelled_texts(docs, labels, per_class))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; documents of fold 1 of 3 are held out from training."""
    docs = documents_table(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_on_documents(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
