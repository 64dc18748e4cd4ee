"""Joins move descriptions to the voxels, not the other way round."""

from __future__ import annotations

import re

from voxelframe.operators.chunks import CHUNK_SCHEMA
from voxelframe.operators.verify import verify_pyramids
from voxelframe.sources.decode import decode_volumes


def test_chunks_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([("a", 0, 0, 0, 0, 1, 1, 1, b"12")], CHUNK_SCHEMA).write.parquet(f"{tmp_path}/chunks")
    chunks = spark.read.parquet(f"{tmp_path}/chunks").mapInPandas(lambda batches: batches, CHUNK_SCHEMA)
    fields = ", ".join(f"{c}_{a} int" for c in ("res", "size", "chunk") for a in "xyz")
    scales = spark.createDataFrame([("a", 0, "image", *[1] * 9), ("a", 1, "image", *[2] * 9)], f"layer_path string, mip int, layer_type string, {fields}")
    plan = verify_pyramids(scales, chunks)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [layer_id" in line]
    assert len(joins) == 3 and all("BuildRight" in line for line in joins)


def test_pages_of_one_volume_stay_spread_over_tasks(spark):
    files = spark.createDataFrame([("p", "#", b"")], "path string, _src string, content binary")
    planes = decode_volumes(spark.createDataFrame([("a", "p", "#")], "layer_id string, path string, _src string"), files)
    assert re.search(r"Join \[path#\d+, z#\d+\]", planes._jdf.queryExecution().sparkPlan().toString())
