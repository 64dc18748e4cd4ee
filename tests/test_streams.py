"""Stream trackers and arriving-slice ingest against the batch jobs over the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voxelframe.operators import progress as P
from voxelframe.plans import jobs
from voxelframe.session import table
from voxelframe.sources import store as S


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_layer_completion_equals_batch_count(spark, small):
    got = jobs.stream_layer_completion(spark, small)
    t = jobs.Tables(spark, small)
    depths = P.accepted_depths(t.stack_jobs, t.source_files)
    counted = P.counted_marks(t.plane_marks, depths).groupBy("layer_id").agg(
        F.count(F.lit(1)).alias("n_done"), F.max("marked_at").alias("last")
    )
    assert rows(got, ["layer_id", "n_done", "last_marked_at"]) == rows(counted, ["layer_id", "n_done", "last"])


def test_chunk_arrivals_agree_with_missing_chunks(spark, small):
    got = jobs.stream_chunk_arrivals(spark, small).collect()
    t = jobs.Tables(spark, small)
    missing = S.missing_chunk_report(t.layer_docs, t.chunk_files).groupBy("layer_path", "mip").count().collect()
    gaps = {(r.layer_path, r.mip): r["count"] for r in missing}
    assert got
    for r in got:
        assert r.n_expected - r.n_present == gaps.get((r.layer_path, r.mip), 0)
        assert r.complete == (gaps.get((r.layer_path, r.mip), 0) == 0)
