"""Tables that one step of a job leaves for the next, in the folder all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from voxelframe.session import checkpoint_root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below ``spark.checkpoint.dir``, with that setting's file system."""
    root = checkpoint_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or root
    return f"{named.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and continue from its stored copy, so that a lost executor costs one step."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bloom_filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Let joins that run inside shuffle both sides, but filter one by the other's keys first, whatever the sizes.

    Spark's Bloom filter has a fixed size (1 MB by default), so a growing table of keys doesn't make it larger.
    By default Spark filters only sides of 10 GB, by tables of keys too large to broadcast but below 10 MB.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(2**63 - 1),
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def documents_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
