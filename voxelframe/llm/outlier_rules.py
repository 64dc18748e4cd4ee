"""Quality rules by robust multivariate outliers, per language and source.

Each text is measured as a whole. What counts as usual differs between languages and sources, so each
pair of them gets a centre and a covariance of its own, from the half of its documents that lie
closest together (minimum covariance determinant): outliers, however many and far, don't move the
measure they are judged by. A document is rejected when its Mahalanobis distance is beyond the cutoff,
which follows from the distances of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table, shared_folder, stored
from voxelframe.llm.text import Words, mix, text_slices

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
#: Each measure and the spread that is added to the estimated one: about what a single symbol, repeated
#: run or line makes in a text of a few hundred words. It matters where usual texts have none of them.
MEASURES = {"word_length": 0.005, "symbols": 0.02, "repeats": 0.05, "capitals": 0.005, "same_lines": 0.1}
#: The share of a group's documents that its centre and covariance rest on.
CORE_SHARE = 0.5
#: Core documents that a group's own estimate must have to weigh as much as its language's.
BORROWED = 50
STEPS = 6
#: The cutoff is at least this: one in a thousand normally distributed documents lies further out.
LEAST_CUTOFF = 4.5
#: How far the lower quartile of a normal distribution lies below its median, in standard deviations.
QUARTILE = 0.6745
#: Distances below this are all taken for usual ones, however close to the centre.
LEAST_USUAL = 0.5


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``; words are runs of other than ASCII white space.

    ``word_chars``: code points in words. ``n_symbols``: characters in ``SYMBOLS``. ``n_dup_lines``:
    lines with a word that equal an earlier line. ``n_repeat_words``: words inside runs of three words
    that the text holds twice or more. ``n_capitals``: letters A-Z.
    """
    docs = docs.drop(*COUNTS)
    names = docs.columns
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                words = Words(texts)
                first, n, data = words.first, len(words.starts), words.data

                def per_text(flags: np.ndarray) -> np.ndarray:
                    total = np.concatenate(([0], np.cumsum(flags)))
                    return total[words.text_starts[1:]] - total[words.text_starts[:-1]]

                in_word = np.zeros(len(data) + 1, dtype=np.int8)
                in_word[words.starts] += 1
                in_word[words.ends] -= 1
                in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
                repeated = np.zeros(n + 2, dtype=bool)
                if n > 2:
                    h, owner = words.hashes(), np.repeat(np.arange(len(texts)), np.diff(first))
                    run = mix(mix(mix(h[:-2]) + h[1:-1]) + h[2:])
                    same = np.flatnonzero(owner[:-2] == owner[2:])
                    _, place, times = np.unique(mix(run[same] + owner[same].astype(np.uint64)), return_inverse=True, return_counts=True)
                    again = same[times[place] > 1]
                    for k in range(3):
                        repeated[again + k] = True
                covered = np.concatenate(([0], np.cumsum(repeated[:n])))
                lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
                found = [np.diff(first), per_text(in_word & (data & 0xC0 != 0x80)), per_text(symbol[data]),
                         np.array([len(x) - len(set(x)) for x in lines]), covered[first[1:]] - covered[first[:-1]],
                         per_text((data >= 65) & (data <= 90))]
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x.astype(np.int64)) for x in found)], [*names, *COUNTS])

    return docs.mapInArrow(count, docs.select("*", *(F.lit(0).cast("long").alias(c) for c in COUNTS)).schema)


def _measures() -> dict:
    """The transformed statistics: logs and roots of shares, near to symmetric on ordinary text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
            "repeats": F.col("n_repeat_words") / words, "capitals": F.sqrt(F.col("n_capitals") / chars),
            "same_lines": F.log1p("n_dup_lines") / F.log1p(words)}


def _estimates(sums: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group, drawn towards its language's where documents are few."""
    size = len(MEASURES)
    upper = np.triu_indices(size)
    least = np.diag(np.array(list(MEASURES.values())) ** 2)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            centres, inverses = [], []
            for n, own, n_all, whole in zip(f["n"], f["total"], f["n_language"], f["total_language"]):
                total = (np.array(own) + np.array(whole) * (BORROWED / n_all)) / (n + BORROWED)
                square = np.zeros((size, size))
                square[upper] = total[size:]
                square = np.triu(square) + np.triu(square, 1).T
                centre = total[:size]
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(square - np.outer(centre, centre) + least).ravel().tolist())
            yield pd.DataFrame({"language": f["language"], "origin": f["origin"], "centre": centres, "inverse": inverses})

    width = len(upper[0]) + size
    per_language = sums.groupBy("language").agg(
        F.sum("n").alias("n_language"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total_language"))
    return sums.join(per_language, "language").mapInPandas(
        solve, "language string, origin string, centre array<double>, inverse array<double>")


def _distance(x: list, centre, inverse):
    """Squared Mahalanobis distance as one expression over the measures."""
    d = [v - centre[i] for i, v in enumerate(x)]
    return sum((d[i] * d[j] * inverse[i * len(x) + j] for i in range(len(x)) for j in range(len(x))), F.lit(0.0))


def outlier_distances(counts: DataFrame, folder: str) -> DataFrame:
    """``counts`` (language, origin and the columns of ``COUNTS``) with ``distance``, in standard deviations.

    Starts from the medians of each language and repeats: measure distances, take the nearest half of
    each group as its core, estimate anew from the core. Every step is a grouped sum over all rows.
    """
    names = list(MEASURES)
    rows = counts.select("*", *(v.alias(k) for k, v in _measures().items()))
    x = [F.col(k) for k in names]
    medians = rows.groupBy("language").agg(F.array(*(F.percentile_approx(k, 0.5, 1000) for k in names)).alias("centre"))
    start = np.diag([1 / v**2 for v in MEASURES.values()]).ravel().tolist()
    estimates = medians.withColumn("inverse", F.array(*map(F.lit, start)))
    keys = ["language"]
    for step in range(STEPS):
        near = rows.join(estimates, keys).withColumn("square", _distance(x, F.col("centre"), F.col("inverse")))
        edge = near.groupBy("language", "origin").agg(F.percentile_approx("square", CORE_SHARE, 1000).alias("edge"))
        products = [a * b for i, a in enumerate(x) for b in x[i:]]
        core = near.join(edge, ["language", "origin"]).where("square <= edge").groupBy("language", "origin").agg(
            F.count("*").alias("n"), F.array(*(F.sum(v) for v in [*x, *products])).alias("total"))
        estimates, keys = stored(_estimates(core), f"{folder}/estimates-{step}"), ["language", "origin"]
    return rows.join(estimates, keys, "left").withColumn(
        "distance", F.sqrt(_distance(x, F.col("centre"), F.col("inverse")))).drop("centre", "inverse", *names)


def distance_cutoff(distances: DataFrame, deviations: float) -> DataFrame:
    """One row with ``cutoff``: so many standard deviations above the median of the logs of ``distance``.

    Logs of usual distances are near to normally distributed. The deviation is read from their lower
    half, since poor texts are in the upper one. Equal distances, as copies have, count once.
    """
    quartile, median = (F.log(F.greatest(F.percentile_approx("distance", share, 1000), F.lit(LEAST_USUAL))) for share in (0.25, 0.5))
    cutoff = F.exp(median + (median - quartile) * (deviations / QUARTILE))
    return distances.select("distance").distinct().agg(F.greatest(cutoff, F.lit(LEAST_CUTOFF)).alias("cutoff"))


def judge_quality(docs: DataFrame, deviations: float = 2.33, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts of ``COUNTS``, base_failed, distance, kept.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those with more than
    ``max_repeat_percent`` % of their words in repeated runs. Of the others, those whose ``distance``
    is at most the cutoff are kept. It lies ``deviations`` above their usual distance; about 1 % of
    usual texts are beyond 2.33.

    ``docs`` has doc_id, text, lang and source; a null lang or source is a group of its own. Null,
    empty and blank texts have counts of 0 and fail. Repeated rows are judged alike. An empty table
    gives an empty result.
    """
    folder = shared_folder(docs.sparkSession, "text-outliers")
    named = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("language"), F.coalesce("source", F.lit("")).alias("origin"))
    counts = stored(text_counts(named).drop("text"), f"{folder}/counts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = stored(outlier_distances(counts, folder).withColumn("base_failed", failed), f"{folder}/distances")
    judged = judged.crossJoin(F.broadcast(distance_cutoff(judged.where("not base_failed"), deviations)))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= F.col("cutoff"))).alias("kept"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts and whether the rules keep it."""
    return judge_quality(documents_table(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
