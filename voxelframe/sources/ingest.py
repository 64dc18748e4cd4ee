"""Ingest: slice stacks and volume files become planes, voxels and ingest tiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelframe.functions import constants as C
from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch
from voxelframe.operators.progress import request_depths
from voxelframe.operators.requests import atlas_resolution, volume_sources
from voxelframe.sources.decode import decode_planes, decode_volumes, probe_files
from voxelframe.sources.listing import indexed_stack_files, list_stack_files


def stack_planes(jobs: DataFrame, files: DataFrame, within_depth: bool = True, layers: DataFrame | None = None) -> DataFrame:
    """Decoded planes of every stack request (all index rows; ``reason`` null for good planes).

    With ``within_depth`` planes at z >= the request's depth are dropped before decoding, with ``layers``
    (layer_id) those of other requests.
    """
    index = indexed_stack_files(jobs, files)
    if layers is not None:
        index = index.join(layers, "layer_id", "left_semi")
    if within_depth:
        depths = request_depths(jobs, files).filter(F.col("axis") == "z").select("layer_id", "depth")
        index = index.join(depths, "layer_id").filter(F.col("z") < F.col("depth")).drop("depth")
    return decode_planes(index, files)


def volume_planes(jobs: DataFrame, files: DataFrame, layers: DataFrame | None = None) -> DataFrame:
    """Decoded pages of every volume request, or of ``layers`` (layer_id); every page of a NaN volume carries reason 'nan'."""
    sources = volume_sources(jobs, files)
    return decode_volumes(sources if layers is None else sources.join(layers, "layer_id", "left_semi"), files)


def planes_to_chunks(planes: DataFrame) -> DataFrame:
    """Good planes as mip-0 chunk rows, one voxel deep."""
    return planes.filter(F.col("reason").isNull()).select(
        "layer_id", F.lit(0).alias("mip"), F.lit(0).alias("x0"), F.lit(0).alias("y0"), F.col("z").alias("z0"),
        "nx", "ny", F.lit(1).alias("nz"), "data",
    )


def _plane_summary(planes: DataFrame) -> DataFrame:
    return planes.filter(F.col("reason").isNull()).select(
        "layer_id", "z", "nx", "ny", F.col("n_samples").alias("n_voxels"), "sum_v", "checksum"
    )


def decode_slice_planes(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Every decodable indexed slice: layer_id, z, nx, ny, n_voxels, sum_v, checksum."""
    return _plane_summary(stack_planes(jobs, files, within_depth=False))


def decode_volume_pages(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Every page of every volume without NaN or infinity: layer_id, z, nx, ny, n_voxels, sum_v, checksum."""
    return _plane_summary(volume_planes(jobs, files))


def cast_samples_uint16(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Per layer, what the uint16 cast did: n_samples, n_changed, n_wrapped, n_rejected."""
    planes = stack_planes(jobs, files, within_depth=False).unionByName(volume_planes(jobs, files))
    return (
        planes.filter(F.col("n_samples").isNotNull())
        .groupBy("layer_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_samples", "n_changed", "n_wrapped", "n_rejected")])
    )


def quarantine_source_files(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Listed slice files and volume sources that cannot be ingested: layer_id, path, reason."""
    stacks = list_stack_files(jobs, files).select("layer_id", "path", "_src")
    vols = volume_sources(jobs, files).select("layer_id", "path", "_src")
    candidates = stacks.unionByName(vols)
    probes = probe_files(candidates, files).filter(F.col("reason").isNotNull())
    return candidates.join(probes, ["path", "_src"]).select("layer_id", "path", "reason")


_VOXEL_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("mip", T.IntegerType())]
    + [T.StructField(a, T.IntegerType()) for a in ("x", "y", "z", "v")]
)

#: Voxels that a task turns into rows at once.
VOXELS_TOGETHER = 1 << 18


def _explode_voxels(batches):
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            values = vol.from_bytes(r.data, r.nx, r.ny, r.nz).ravel()
            for start in range(0, values.size, VOXELS_TOGETHER):
                part = values[start : start + VOXELS_TOGETHER].astype(np.int32)
                z, y, x = (k.astype(np.int32) for k in np.unravel_index(np.arange(start, start + part.size), (r.nz, r.ny, r.nx)))
                yield pd.DataFrame({"layer_id": r.layer_id, "mip": np.int32(r.mip), "x": x + np.int32(r.x0), "y": y + np.int32(r.y0),
                                    "z": z + np.int32(r.z0), "v": part})


def voxels(chunks: DataFrame) -> DataFrame:
    """Flat voxel form of chunks: layer_id, mip, x, y, z, v."""
    return chunks.select(*ch.CHUNK_COLS).mapInPandas(_explode_voxels, _VOXEL_SCHEMA)


def slice_voxels(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Every ingested voxel of every stack below its depth: layer_id, mip, x, y, z, v."""
    return voxels(planes_to_chunks(stack_planes(jobs, files)))


def flip_y(chunks: DataFrame, heights: DataFrame) -> DataFrame:
    """Mirror chunks top to bottom within each layer's height (layer_id, size_y): y -> size_y-1-y."""

    @vol.few_at_once
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                arr = vol.from_bytes(r.data, r.nx, r.ny, r.nz)[:, ::-1, :]
                mask = ch.unpack_mask(r.present, r.nx, r.ny, r.nz)[:, ::-1, :]
                out.append((r.layer_id, r.mip, r.x0, r.size_y - (r.y0 + r.ny), r.z0, r.nx, r.ny, r.nz,
                            vol.to_bytes(arr), ch.pack_mask(mask)))
            yield pd.DataFrame(out, columns=ch.GRID_COLS)

    joined = chunks.select(*ch.GRID_COLS).join(heights.select("layer_id", "size_y"), "layer_id")
    return joined.mapInPandas(run, ch.GRID_SCHEMA)


def flip_label_planes(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Fixed-atlas label planes mirrored within their own height: layer_id, z, n_voxels, sum_v, checksum."""
    labels = jobs.filter(F.col("kind") == "labels_fixed")
    planes = planes_to_chunks(stack_planes(labels, files, within_depth=False))
    return ch.chunk_stats(_flip_rows(planes)).select(
        "layer_id", F.col("z0").alias("z"), "n_voxels", "sum_v", "checksum"
    )


def _flip_rows(chunks: DataFrame) -> DataFrame:
    @vol.few_at_once
    def run(batches):
        for pdf in batches:
            out = [
                (r.layer_id, r.mip, r.x0, r.y0, r.z0, r.nx, r.ny, r.nz,
                 vol.to_bytes(vol.from_bytes(r.data, r.nx, r.ny, r.nz)[:, ::-1, :]))
                for r in pdf.itertuples(index=False)
            ]
            yield pd.DataFrame(out, columns=ch.CHUNK_COLS)

    return chunks.select(*ch.CHUNK_COLS).mapInPandas(run, ch.CHUNK_SCHEMA)


_ROW_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("y", T.IntegerType()),
     T.StructField("n", T.LongType()), T.StructField("s", T.LongType()), T.StructField("c", T.LongType())]
)


def _row_partials(batches):
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            arr = vol.from_bytes(r.data, r.nx, r.ny, r.nz).astype(np.int64)
            ys = np.arange(r.y0, r.y0 + r.ny)
            w = vol.weights(r.x0, r.y0, r.z0, r.nx, r.ny, r.nz)
            yield pd.DataFrame({"layer_id": r.layer_id, "y": ys.astype(np.int32),
                                "n": np.full(r.ny, r.nx * r.nz, dtype=np.int64),
                                "s": arr.sum(axis=(0, 2)), "c": (arr * w).sum(axis=(0, 2))})


def paxinos_volumes(jobs: DataFrame) -> DataFrame:
    axes = atlas_resolution(jobs).filter(F.col("slice_axis") == "y").select("layer_id")
    return jobs.join(axes, "layer_id", "left_semi")


def reslice_along_y(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """x-z plane statistics, one per y, of volumes of the y-sliced atlas: layer_id, y, n_voxels, sum_v, checksum.

    Each page contributes per-row partial sums, combined by a map-side partial aggregation.
    """
    pages = planes_to_chunks(volume_planes(paxinos_volumes(jobs), files))
    partial = pages.mapInPandas(_row_partials, _ROW_SCHEMA)
    return partial.groupBy("layer_id", "y").agg(
        F.sum("n").alias("n_voxels"), F.sum("s").alias("sum_v"), F.sum("c").alias("checksum")
    )


def ingest_chunks(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """mip-0 planes of every stack (below depth) and volume, as chunk rows."""
    return planes_to_chunks(stack_planes(jobs, files)).unionByName(planes_to_chunks(volume_planes(jobs, files)))


def tile_ingest_grid(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Ingest tiles of 1024x1024x1: layer_id, mip, chunk_name, n_voxels, sum_v, checksum."""
    return ch.summary(ch.chunk_stats(ch.cut(ingest_chunks(jobs, files), C.INGEST_CHUNK)))
