"""Image layers built straight from folders of slice files, without requests or a prepared listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.operators import chunks as ch
from voxelframe.plans import builds as B
from voxelframe.sources import ingest as I
from voxelframe.sources.folders import decode_slice_files, folder_slices, list_tree


def folder_scales(planes: DataFrame, resolution: tuple[int, int, int]) -> DataFrame:
    """Scales of in-plane pyramids: as wide and high as the first good plane, as deep as there are files."""
    size = planes.groupBy("layer_id").agg(
        F.min_by(F.struct("nx", "ny"), F.when(F.col("reason").isNull(), F.col("z"))).alias("first"), F.count("*").cast("int").alias("size_z"))
    return B.with_levels(size.where("first.nx is not null").select(
        "layer_id", F.lit("raw").alias("kind"), F.col("layer_id").alias("layer_path"), F.lit(0).alias("mip"), F.lit("image").alias("layer_type"),
        F.lit("mean").alias("method"), *[F.lit(1).alias(f"f{a}") for a in "xyz"],
        F.col("first.nx").alias("size_x"), F.col("first.ny").alias("size_y"), "size_z",
        *[F.lit(r).cast("bigint").alias(f"res_{a}") for r, a in zip(resolution, "xyz")],
        *[F.lit(c).alias(f"chunk_{a}") for c, a in zip(C.INGEST_CHUNK, "xyz")]))


def build_folder_stacks(spark: SparkSession, root: str, out: str, store, resolution: tuple[int, int, int] = (1000, 1000, 1000)) -> DataFrame:
    """Build every folder below ``root`` that directly holds slice files into a layer below ``out``, mips 0-4.

    Files that can't be decoded leave gaps. ``resolution`` is the voxel size in nm that the metadata states.
    Returns layer_id (the folder's path below ``root``), mip, chunk_name, n_voxels, sum_v and checksum; a folder
    without any good file gives no layer.
    """
    planes = store(decode_slice_files(folder_slices(list_tree(spark, root), root)), "planes")
    scales = store(folder_scales(planes, resolution), "scales")
    return B.store_layers(ch.fit_planes(I.planes_to_chunks(planes), scales.where("mip = 0")), scales, out, store)
