"""Bounded samples of labelled documents, to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; fold 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int = 50_000) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of up to ``per_class`` documents of each label, no text over ``max_chars``.

    ``labels`` has ``doc_id`` and ``label``; rows without either are left out, and of several labels
    of one document the larger holds. The choice follows a hash of ``doc_id``, so it does not depend
    on how rows are spread. At most ``2 * per_class * max_chars`` characters reach the driver.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    ordered = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = ordered[0].unionByName(ordered[1])  # at most 2 * per_class rows
    rows = (docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    return [r["text"] for r in rows], [int(r["label"]) for r in rows]
