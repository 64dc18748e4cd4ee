"""Small volumes as chunk rows, and back, for tests."""

from __future__ import annotations

import numpy as np

from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch
from voxelframe.sources.ingest import voxels


def planes_df(spark, volume: np.ndarray, layer: str = "L"):
    """One chunk row per z plane of a (z, y, x) uint16 volume."""
    nz, ny, nx = volume.shape
    rows = [(layer, 0, 0, 0, z, nx, ny, 1, vol.to_bytes(volume[z:z + 1])) for z in range(nz)]
    return spark.createDataFrame(rows, ch.CHUNK_SCHEMA)


def to_array(df, shape) -> np.ndarray:
    """Assemble the flat voxels of chunks back into a (z, y, x) array; -1 where no voxel."""
    out = np.full(shape, -1, dtype=np.int64)
    pdf = voxels(df.select(*ch.CHUNK_COLS)).toPandas()
    out[pdf.z.values, pdf.y.values, pdf.x.values] = pdf.v.values
    return out
