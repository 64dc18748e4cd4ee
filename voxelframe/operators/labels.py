"""Per-label and per-intensity statistics of volumes, combined from per-chunk partials.

Every statistic is computed per chunk inside a task (numpy), then merged by an ordinary
aggregation, so Spark combines partials map-side and no group ever holds a whole volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch

LABEL_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("label", T.IntegerType()),
     T.StructField("n_voxels", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in ("x_min", "x_max", "y_min", "y_max", "z_min", "z_max")]
)


#: Voxels that a task sorts by label at once.
VOXELS_SORTED = 1 << 18


def _label_boxes(arr: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The labels of a (z, y, x) array, their voxel counts, and their lowest and highest z, y and x, one row per axis."""
    counts = np.zeros(1 << 16, dtype=np.int64)
    low, high = np.full((3, 1 << 16), np.iinfo(np.int32).max, dtype=np.int32), np.full((3, 1 << 16), -1, dtype=np.int32)
    flat = arr.ravel()
    for start in range(0, flat.size, VOXELS_SORTED):
        part = flat[start : start + VOXELS_SORTED]
        order = np.argsort(part, kind="stable")
        labels, starts, found = np.unique(part[order], return_index=True, return_counts=True)
        counts[labels] += found
        for axis, at in enumerate(np.unravel_index(order + start, arr.shape)):
            low[axis, labels] = np.minimum(low[axis, labels], np.minimum.reduceat(at, starts))
            high[axis, labels] = np.maximum(high[axis, labels], np.maximum.reduceat(at, starts))
    labels = np.flatnonzero(counts)
    return labels, counts[labels], low[:, labels], high[:, labels]


def label_rows(batches):
    """Task function behind ``label_partials``: chunk rows in, one table per chunk out."""
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            labels, counts, low, high = _label_boxes(vol.from_bytes(r.data, r.nx, r.ny, r.nz))
            cols = {}
            for axis, name, off in ((2, "x", r.x0), (1, "y", r.y0), (0, "z", r.z0)):
                cols[f"{name}_min"] = (low[axis] + off).astype(np.int32)
                cols[f"{name}_max"] = (high[axis] + off).astype(np.int32)
            yield pd.DataFrame({"layer_id": r.layer_id, "label": labels.astype(np.int32), "n_voxels": counts, **cols})


def label_partials(chunks: DataFrame) -> DataFrame:
    """Per chunk and label: voxel count and bounding box (layer_id, label, n_voxels, x_min..z_max)."""
    return chunks.select(*ch.CHUNK_COLS).mapInPandas(label_rows, LABEL_SCHEMA)


def label_census(chunks: DataFrame) -> DataFrame:
    """Voxel count and bounding box of every label of every layer (layer_id, label, ...)."""
    return merged_labels(label_partials(chunks))


def merged_labels(partials: DataFrame) -> DataFrame:
    """``label_partials`` of many chunks as one row per layer and label."""
    return partials.groupBy("layer_id", "label").agg(
        F.sum("n_voxels").alias("n_voxels"),
        *[F.min(f"{a}_min").alias(f"{a}_min") for a in "xyz"],
        *[F.max(f"{a}_max").alias(f"{a}_max") for a in "xyz"],
    )


def approx_label_count(chunks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct labels per layer with a HyperLogLog++ sketch over per-chunk partials: layer_id, n_voxels, approx_labels."""
    return label_partials(chunks).groupBy("layer_id").agg(
        F.sum("n_voxels").alias("n_voxels"), F.approx_count_distinct("label", rsd).alias("approx_labels")
    )


_HIST_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("v", T.IntegerType()), T.StructField("n", T.LongType())]
)


def _histogram(batches):
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            values, counts = np.unique(vol.from_bytes(r.data, r.nx, r.ny, r.nz), return_counts=True)
            yield pd.DataFrame({"layer_id": r.layer_id, "v": values.astype(np.int32), "n": counts.astype(np.int64)})


def intensity_histogram(chunks: DataFrame) -> DataFrame:
    """Exact histogram of uint16 values per layer (layer_id, v, n): at most 65536 rows per layer."""
    return chunks.select(*ch.CHUNK_COLS).mapInPandas(_histogram, _HIST_SCHEMA).groupBy("layer_id", "v").agg(
        F.sum("n").alias("n")
    )


def display_range(chunks: DataFrame, low: float = 0.005, high: float = 0.995) -> DataFrame:
    """Low and high percentiles of each layer's values from its histogram: layer_id, n_voxels, p005, p995.

    The value at a fraction q is the smallest v whose cumulative count reaches ceil(q * n).
    """
    hist = intensity_histogram(chunks)
    w = Window.partitionBy("layer_id").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("layer_id"))
    )

    def rank(q):
        return F.greatest(F.lit(1), F.ceil(F.col("total") * F.lit(q)))

    return cum.groupBy("layer_id").agg(
        F.first("total").alias("n_voxels"),
        F.min(F.when(F.col("cum") >= rank(low), F.col("v"))).alias("p005"),
        F.min(F.when(F.col("cum") >= rank(high), F.col("v"))).alias("p995"),
    ).select("layer_id", F.col("n_voxels").cast("bigint"), F.col("p005").cast("int"), F.col("p995").cast("int"))
