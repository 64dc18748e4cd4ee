"""Overlays label volumes on images of another voxel size, chunk by chunk."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import volume as vol
from voxelframe.sources import store as S
from voxelframe.sources.folders import read_bytes

_AXES = "xyz"
_ENDS = [f"{a}_{end}" for a in _AXES for end in ("min", "max")]
_SIGNAL = ", ".join(["image_path string, label_path string, label int, n_voxels long, sum_v long", *(f"{c} int" for c in _ENDS)])


def label_index(i, image_res, label_res):
    """Along one axis, the label voxel that holds the centre of image voxel ``i``; numbers, arrays or columns."""
    return (2 * i + 1) * image_res // (2 * label_res)


def _chunk(r, side: str) -> np.ndarray | None:
    """The voxels of one side's chunk file, or None if it can't be read."""
    data, reason = S._decompress(read_bytes(getattr(r, f"{side}_file")))
    shape = [getattr(r, f"{side}_{a}1") - getattr(r, f"{side}_{a}0") for a in "zyx"]
    return np.frombuffer(data, dtype=vol.UINT16_LE).reshape(shape) if reason is None and len(data) == 2 * np.prod(shape) else None


def _ends(which: np.ndarray, n_labels: int, places: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The first and last place of every label along each axis of ``which``, an array (z, y, x) of label numbers."""
    ends = {}
    for axis, a in enumerate("zyx"):
        met = np.zeros((len(places[a]), n_labels), dtype=bool)
        for k, plane in enumerate(np.moveaxis(which, axis, 0)):
            met[k, plane.ravel()] = True
        ends[f"{a}_min"] = places[a][met.argmax(axis=0)]
        ends[f"{a}_max"] = places[a][len(met) - 1 - met[::-1].argmax(axis=0)]
    return ends


def _signal(batches):
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            image, labels = _chunk(r, "image"), _chunk(r, "label")
            if image is None or labels is None:
                continue
            inside, place, at_image = [], [], {}
            for a in "zyx":
                i = np.arange(getattr(r, f"image_{a}0"), getattr(r, f"image_{a}1"))
                at = label_index(i, getattr(r, f"image_res_{a}"), getattr(r, f"label_res_{a}")) - getattr(r, f"label_{a}0")
                fits = (at >= 0) & (at < getattr(r, f"label_{a}1") - getattr(r, f"label_{a}0"))
                inside.append(fits)
                place.append(at[fits])
                at_image[a] = i[fits]
            if not all(len(i) for i in at_image.values()):
                continue
            found, which = np.unique(labels[np.ix_(*place)], return_inverse=True)
            values = image[np.ix_(*inside)].astype(np.int64).ravel()
            sums = np.zeros(len(found), dtype=np.int64)
            np.add.at(sums, which.ravel(), values)
            ends = _ends(which.reshape([len(p) for p in place]), len(found), at_image)
            yield pd.DataFrame({"image_path": r.image_path, "label_path": r.label_path, "label": found.astype(np.int32),
                                "n_voxels": np.bincount(which.ravel(), minlength=len(found)), "sum_v": sums, **ends})


def _side(listing: DataFrame, scales: DataFrame, side: str, kind: str) -> DataFrame:
    """Full-resolution chunks of layers of one kind, their columns named for the side."""
    res = scales.where((F.col("mip") == 0) & (F.col("layer_type") == kind)).select("layer_path", "mip", *(f"res_{a}" for a in _AXES))
    columns = ["file", *(f"{a}{k}" for a in _AXES for k in "01"), *(f"{c}_{a}" for c in ("res", "chunk", "size") for a in _AXES)]
    return listing.join(res, ["layer_path", "mip"]).select(
        F.regexp_extract("layer_path", "^(.*)/", 1).alias("parent"), F.col("layer_path").alias(f"{side}_path"),
        *(F.col(c).alias(f"{side}_{c}") for c in columns))


def region_signal(scales: DataFrame, listing: DataFrame) -> DataFrame:
    """Voxels and summed values of every image under each label of the segmentations in its parent folder.

    An image voxel takes the label of the label voxel that holds its centre; where that is missing, the voxel
    is left out. Only the names of overlapping chunks are joined; a task reads both files and returns sums.
    ``x_min`` to ``z_max`` is the box of the label's image voxels, both ends included.
    """
    image, label = _side(listing, scales, "image", "image"), _side(listing, scales, "label", "segmentation")
    grids = label.select("parent", "label_path", *(f"label_{c}_{a}" for c in ("res", "chunk") for a in _AXES)).distinct()
    wanted = image.join(grids, "parent")
    for a in _AXES:
        first, last = (F.floor((2 * i + 1) * F.col(f"image_res_{a}") / (2 * F.col(f"label_res_{a}"))) for i in (
            F.col(f"image_{a}0"), F.col(f"image_{a}1") - 1))
        cells = F.sequence(F.floor(first / F.col(f"label_chunk_{a}")), F.floor(last / F.col(f"label_chunk_{a}")))
        wanted = wanted.withColumn(f"cell_{a}", F.explode(cells))
    wanted = wanted.drop(*(c for c in grids.columns if c != "label_path"))
    placed = label.select("*", *(F.floor(F.col(f"label_{a}0") / F.col(f"label_chunk_{a}")).alias(f"cell_{a}") for a in _AXES))
    pairs = wanted.join(placed, ["label_path", *(f"cell_{a}" for a in _AXES)])
    return pairs.repartition("image_file", "label_file").mapInPandas(_signal, _SIGNAL).groupBy("image_path", "label_path", "label").agg(
        F.sum("n_voxels").alias("n_voxels"), F.sum("sum_v").alias("sum_v"),
        *((F.min if c.endswith("min") else F.max)(c).alias(c) for c in _ENDS))
