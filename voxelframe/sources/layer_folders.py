"""Finished layers opened by their folder: metadata, chunk listing and chunk contents straight from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.operators import chunks as ch
from voxelframe.session import cut_lineage, materializer, run_folder
from voxelframe.sources import store as S
from voxelframe.sources.folders import _with_content, list_tree, read_files


def open_layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Layers below ``root``: their documents, their scales and the listing of their grid chunks.

    Documents are (layer_path, info, modified_at), unparsable ones included; ``store.unparsable_docs`` reports
    those. ``layer_path`` is the layer's folder below ``root``; ``file`` in the listing is the whole path.
    """
    below = len(root.rstrip("/")) + 1
    files = list_tree(spark, root)
    docs = cut_lineage(read_files(files.where("name = 'info'").select("path", "folder", "modification_time")).select(
        F.substring("folder", below, 1 << 30).alias("layer_path"), F.col("content").cast("string").alias("info"),
        F.col("modification_time").alias("modified_at")))
    scales = cut_lineage(S.read_layer_docs(docs))
    listed = files.where("name != 'info'").select(F.col("path").alias("file"), F.substring("path", below, 1 << 30).alias("path"))
    # Written as a table: a checkpoint would keep the filters on the names, and joins over them take long to plan.
    return docs, scales, materializer(run_folder(spark, "listing"))(S.match_chunk_paths(listed, scales).where("on_grid"), "chunks")


def layer_chunks(listing: DataFrame) -> DataFrame:
    """Readable chunks of a listing (layer_id is the layer's path); files are read and checked in one step."""
    rows = listing.select("layer_path", "mip", *(f"{a}{k}" for a in "xyz" for k in "01"), *(f"size_{a}" for a in "xyz"), F.col("file").alias("path"))
    read = rows.repartition("path").mapInPandas(lambda batches: S._read_rows(_with_content(batches)), S._READ_SCHEMA)
    return read.where("reason is null").select(*ch.CHUNK_COLS)
