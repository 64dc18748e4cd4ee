"""Cuts boxes out of stored images, as layers of their own that open in place."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch
from voxelframe.operators.overlay import _chunk, _side

_AXES = "xyz"


def _cut(batches):
    """The part of an image chunk in each box, placed from the box's start; rows of one file follow each other."""
    file = block = None
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if r.image_file != file:
                file, block = r.image_file, _chunk(r, "image")
            if block is None:
                continue
            start = {a: max(getattr(r, f"image_{a}0"), getattr(r, f"{a}_min")) for a in _AXES}
            end = {a: min(getattr(r, f"image_{a}1"), getattr(r, f"{a}_max") + 1) for a in _AXES}
            part = block[tuple(slice(start[a] - getattr(r, f"image_{a}0"), end[a] - getattr(r, f"image_{a}0")) for a in "zyx")]
            yield pd.DataFrame([(r.layer_id, 0, *(start[a] - getattr(r, f"{a}_min") for a in _AXES),
                                 *(end[a] - start[a] for a in _AXES), vol.to_bytes(part))], columns=ch.CHUNK_COLS)


def cut_boxes(boxes: DataFrame, scales: DataFrame, listing: DataFrame) -> DataFrame:
    """Chunks of every box (layer_id, image_path, x_min to z_max, both ends included), in the image's coordinates.

    The grid of chunks starts at the box's corner. Only chunks that a box overlaps are opened, once for all boxes.
    Missing and unreadable ones leave gaps, marked in ``present``; chunks without any voxel aren't made.
    """
    images = _side(listing, scales, "image", "image")
    grids = scales.where("mip = 0").select(F.col("layer_path").alias("image_path"), *(f"chunk_{a}" for a in _AXES))
    wanted = boxes.join(grids, "image_path")
    for a in _AXES:
        cells = F.sequence(F.floor(F.col(f"{a}_min") / F.col(f"chunk_{a}")), F.floor(F.col(f"{a}_max") / F.col(f"chunk_{a}")))
        wanted = wanted.withColumn(f"cell_{a}", F.explode(cells)).drop(f"chunk_{a}")
        images = images.withColumn(f"cell_{a}", F.floor(F.col(f"image_{a}0") / F.col(f"image_chunk_{a}")))
    meetings = wanted.join(images.drop("parent"), ["image_path", *(f"cell_{a}" for a in _AXES)])
    pieces = meetings.repartition("image_file").sortWithinPartitions("image_file").mapInPandas(_cut, ch.CHUNK_SCHEMA)
    extents = boxes.select("layer_id", *((F.col(f"{a}_max") - F.col(f"{a}_min") + 1).alias(f"size_{a}") for a in _AXES))
    placed = ch.regrid(pieces, C.PYRAMID_CHUNK, extents).join(boxes.select("layer_id", *(f"{a}_min" for a in _AXES)), "layer_id")
    return placed.withColumns({f"{a}0": F.col(f"{a}0") + F.col(f"{a}_min") for a in _AXES}).select(*ch.GRID_COLS)
