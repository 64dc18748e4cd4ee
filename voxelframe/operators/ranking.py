"""Rank rows within a key without sending a whole key to one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(col))`` puts every
row of a key into one task; one request can hold a large share of all slice
files. Here the rows are range-partitioned on (key, order), each task ranks its
own sorted run, and a small table of per-task counts gives each run its offset.
The ranked runs are checkpointed before the counts are taken: range boundaries come
from sampling, so two evaluations of the same plan may cut the runs differently,
and the offsets must be computed from the very runs they are added to.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelframe.session import cut_lineage


def rank_within(df: DataFrame, key: str, order: str, out: str = "idx") -> DataFrame:
    """Add ``out``: the 0-based position of ``order`` among rows of the same ``key``.

    Ties in ``order`` get distinct consecutive positions in arbitrary order, so
    callers pass distinct (key, order) rows.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumnRenamed(key, _KEY)
        .repartitionByRange(n_parts, _KEY, order)
        .sortWithinPartitions(_KEY, order)
    )
    schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField("_part", T.IntegerType(), False), T.StructField("_local", T.LongType(), False)]
    )
    local = cut_lineage(ranged.mapInPandas(_local_ranks, schema))
    counts = local.groupBy("_part", _KEY).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(_KEY).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", _KEY, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_part", _KEY])
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
        .withColumnRenamed(_KEY, key)
    )


_KEY = "_rank_key"


def _local_ranks(batches):
    """Rank rows within each run of equal keys of one sorted partition."""
    part = TaskContext.get().partitionId()
    last_key, count = object(), 0
    for pdf in batches:
        ranks = []
        for k in pdf[_KEY]:
            if k != last_key:
                last_key, count = k, 0
            ranks.append(count)
            count += 1
        pdf["_part"] = part
        pdf["_local"] = ranks
        yield pdf
