"""Turns raw documents into packed training sequences, in five stages.

Each stage gets the documents that its predecessor kept, as stored, and returns documents again; the
last returns the pieces of sequences. ``run`` applies them all.

Null texts count as empty ones, and null ids, languages and sources are passed on. Repeated rows go through
every stage, but one of them is left by the third. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.line_dedup import drop_repeated_lines
from voxelframe.llm.near_duplicates import near_duplicate_groups
from voxelframe.llm.packing import pack_documents
from voxelframe.llm.phrase_index import contamination
from voxelframe.llm.quality_attention import score_quality, train_on_documents
from voxelframe.llm.storage import documents_table, shared_folder, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents below this quality score go: the classifier takes them for poor rather than good.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, doesn't reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, train_on_documents(docs, labels)).where(F.col("quality_score") >= LEAST_QUALITY).select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that five or more of them hold; one document keeps each line."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, which share at least 80 % of their word runs.

    Rows are told apart by number, not by ``doc_id``: of identical rows one stays, and a text whose id is
    also given to a duplicate is kept.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), f"{shared_folder(spark, 'numbered')}/rows")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), percent=80)
    return rows.join(groups.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti").select(*COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold a notable share of benchmark passages."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return contamination(docs, items).where("not contaminated").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next begins."""
    docs, out = documents_table(spark, folder), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{out}/{number}")
    return docs
