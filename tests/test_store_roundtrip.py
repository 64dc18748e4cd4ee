"""Layers written by the regrid and pyramid jobs read back through the store reader with equal sums."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from voxelframe.operators import chunks as ch
from voxelframe.plans import jobs
from voxelframe.session import checkpoint_root
from voxelframe.sources import store as S


def run_and_find(spark, fn, medium, prefix):
    """Run a job; return its rows and the one output folder named ``prefix-*`` it created."""
    pattern = os.path.join(checkpoint_root(spark), prefix + "-*")
    before = set(glob.glob(pattern))
    rows = fn(spark, medium).collect()
    (out,) = set(glob.glob(pattern)) - before
    return rows, out


def written_tables(spark, out: str):
    """The written layers as store tables: layer_docs from the info files, chunk_files from the rest."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(out)
        .withColumn("path", F.regexp_replace("path", "^file:", ""))
    )
    name = F.substring_index("path", "/", -1)
    docs = files.filter(name == "info").select(
        F.regexp_extract("path", r"^(.*)/info$", 1).alias("layer_path"),
        F.col("content").cast("string").alias("info"),
        F.lit(dt.datetime(2026, 4, 1)).alias("modified_at"),
    )
    chunks = files.filter((name != "info") & (name != "provenance")).select(
        "path", F.col("modificationTime").alias("modification_time"), "content"
    )
    return docs, chunks


def per_level(rows):
    out = {}
    for r in rows:
        key = (r.mip,)
        n, s = out.get(key, (0, 0))
        out[key] = (n + r.n_voxels, s + r.sum_v)
    return out


def test_rechunked_layers_read_back(spark, medium):
    got, out = run_and_find(spark, jobs.rechunk_stored_layer, medium, "rechunked")
    docs, chunks = written_tables(spark, out)
    scales = S.read_layer_docs(docs).collect()
    assert scales and all((s.chunk_x, s.chunk_y, s.chunk_z) == (128, 128, 64) for s in scales)
    assert not any(s.layer_path.endswith("_rechunkme") for s in scales)
    back = S.read_stored_chunks(docs, chunks).collect()
    assert S.chunk_integrity_report(docs, chunks).count() == 0
    assert sorted((r.chunk_name, r.n_voxels, r.sum_v, r.checksum) for r in back) == sorted(
        (r.chunk_name, r.n_voxels, r.sum_v, r.checksum) for r in got
    )


def test_pyramid_levels_read_back(spark, medium):
    got, out = run_and_find(spark, jobs.pyramid_inplane_levels, medium, "pyramid")
    docs, chunks = written_tables(spark, out)
    mips = sorted({s.mip for s in S.read_layer_docs(docs).collect()})
    assert mips == [0, 1, 2, 3, 4]
    back = []
    for mip in range(1, 5):
        level = S.stored_chunks(docs, chunks, mip=mip)
        back += ch.summary(ch.chunk_stats(level), "layer_path").collect()
    assert per_level(back) == per_level(r for r in got if r.mip > 0)
