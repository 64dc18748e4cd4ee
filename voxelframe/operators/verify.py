"""Checks stored pyramids: every voxel of a level against the cell it covers in the level below."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch

_AXES = "xyz"


def expected_values(block: np.ndarray, mask: np.ndarray, inside: np.ndarray, factors: tuple[int, int, int], mode: bool):
    """Values that a level should have, and where they are known: cells that hold voxels, all of them present.

    ``inside`` marks the voxels within the extent of the level below; arrays are (z, y, x), whole cells each.
    """
    sums, counts = vol.pool_mean(block, mask, factors)
    whole = (counts > 0) & (counts == vol.pool_mean(inside, inside, factors)[1])
    return (vol.pool_mode(block, mask, factors)[0] if mode else sums // np.maximum(counts, 1)), whole


def _compare(pdf: pd.DataFrame) -> pd.DataFrame:
    above, below = pdf[pdf.is_above], pdf[~pdf.is_above]
    checked = wrong = 0
    if len(above):
        up = above.iloc[0]
        f = tuple(int(up[f"f{a}"]) for a in "zyx")
        start = np.array([up.z0, up.y0, up.x0]) * f
        shape = np.array([up.nz, up.ny, up.nx]) * f
        block, mask = np.zeros(shape, dtype=np.uint16), np.zeros(shape, dtype=bool)
        for r in below.itertuples(index=False):
            low = np.array([r.z0, r.y0, r.x0]) - start
            fits = np.minimum(shape - low, [r.nz, r.ny, r.nx])
            if (fits <= 0).any():
                continue
            box = tuple(slice(int(a), int(a + n)) for a, n in zip(low, fits))
            block[box] = vol.from_bytes(r.data, r.nx, r.ny, r.nz)[tuple(slice(0, int(n)) for n in fits)]
            mask[box] = True
        ends = np.array([up.end_z, up.end_y, up.end_x]) - start
        inside = np.zeros(shape, dtype=bool)
        inside[tuple(slice(0, max(0, int(e))) for e in ends)] = True
        values, whole = expected_values(block, mask, inside, f, up.layer_type == "segmentation")
        stored = vol.from_bytes(up.data, up.nx, up.ny, up.nz)
        checked, wrong = int(whole.sum()), int((whole & (stored != values)).sum())
    first = pdf.iloc[0]
    return pd.DataFrame([(first.layer_id, int(first.mip), checked, wrong)], columns=["layer_path", "mip", "n_checked", "n_wrong"])


def verify_pyramids(scales: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per layer level: layer_path, mip, n_expected, n_present, n_checked, n_wrong (voxels).

    A voxel is checked if its cell in the level below holds voxels and lacks none. It should be the floored
    mean of the cell for images, or its most frequent label (the lowest of equally frequent ones) for
    segmentations. ``chunks`` are the readable ones; every group holds one chunk and what lies below it.
    """
    lower = scales.select("layer_path", (F.col("mip") + 1).alias("mip"), *(F.col(f"{c}_{a}").alias(f"{c}_below_{a}") for c in ("res", "size") for a in _AXES))
    steps = scales.join(lower, ["layer_path", "mip"]).select(
        F.col("layer_path").alias("layer_id"), "mip", "layer_type", *(F.col(f"chunk_{a}") for a in _AXES),
        *(F.floor(F.col(f"res_{a}") / F.col(f"res_below_{a}")).cast("int").alias(f"f{a}") for a in _AXES),
        *(F.col(f"size_below_{a}").alias(f"end_{a}") for a in _AXES))
    # Levels are few. Unless told, Spark may take the chunks for the smaller table, as it can't know what they hold.
    steps = F.broadcast(steps)
    above = chunks.join(steps, ["layer_id", "mip"]).select(
        "*", *(F.floor(F.col(f"{a}0") / F.col(f"chunk_{a}")).cast("int").alias(f"t{a}") for a in _AXES), F.lit(True).alias("is_above"))
    # Chunks are cut where the grid of the level above has its borders, so each piece goes to one group.
    pieces = chunks.withColumn("mip", F.col("mip") + 1).join(steps, ["layer_id", "mip"])
    pieces = pieces.select("*", *((F.col(f"chunk_{a}") * F.col(f"f{a}")).alias(f"span_{a}") for a in _AXES)).mapInPandas(
        _cut_to_spans, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in ch.CHUNK_FIELDS), *(f"t{a} int" for a in _AXES)]))
    pieces = pieces.join(steps, ["layer_id", "mip"]).withColumn("is_above", F.lit(False))
    results = above.unionByName(pieces).groupBy("layer_id", "mip", "tx", "ty", "tz").applyInPandas(
        _compare, "layer_path string, mip int, n_checked long, n_wrong long")
    present = chunks.groupBy(F.col("layer_id").alias("layer_path"), "mip").agg(F.sum(F.col("nx").cast("long") * F.col("ny") * F.col("nz")).alias("n_present"))
    out = scales.join(present, ["layer_path", "mip"], "left").join(
        results.groupBy("layer_path", "mip").agg(F.sum("n_checked").alias("n_checked"), F.sum("n_wrong").alias("n_wrong")), ["layer_path", "mip"], "left")
    return out.select("layer_path", "mip", (F.col("size_x").cast("long") * F.col("size_y") * F.col("size_z")).alias("n_expected"),
                      *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_present", "n_checked", "n_wrong")))


@vol.few_at_once
def _cut_to_spans(batches):
    columns = [*ch.CHUNK_COLS, "tx", "ty", "tz"]
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            block = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            for za, zb in vol.grid_ranges(r.z0, r.z0 + r.nz, r.span_z):
                for ya, yb in vol.grid_ranges(r.y0, r.y0 + r.ny, r.span_y):
                    for xa, xb in vol.grid_ranges(r.x0, r.x0 + r.nx, r.span_x):
                        part = block[za - r.z0 : zb - r.z0, ya - r.y0 : yb - r.y0, xa - r.x0 : xb - r.x0]
                        out.append((r.layer_id, r.mip, xa, ya, za, xb - xa, yb - ya, zb - za, vol.to_bytes(part),
                                    xa // r.span_x, ya // r.span_y, za // r.span_z))
        yield pd.DataFrame(out, columns=columns)
