"""File checks that decide extents and quarantine: NaN volumes, cut files, tables not read from disk."""

from __future__ import annotations

import numpy as np

from voxelframe.functions import tiff
from voxelframe.operators.requests import measured_extents
from voxelframe.session import table

from .tiffs import make_tiff


def test_listing_held_in_memory_has_extents(spark, small):
    jobs, files = table(spark, small, "stack_jobs"), table(spark, small, "source_files")
    rows = files.limit(200).collect()
    held = spark.createDataFrame(rows, files.schema)
    paths = [r.path for r in rows]
    read = files.where(files.path.isin(paths))
    assert measured_extents(jobs, held).count() == measured_extents(jobs, read).count() > 0


def test_nan_volume_keeps_its_extent():
    pages = [np.ones((3, 5), dtype="<f4"), np.full((3, 5), np.nan, dtype="<f4")]
    assert tiff.probe(make_tiff(np.stack(pages)))[:4] == (tiff.NAN, 5, 3, 2)
