"""Request catalog rules on small hand-built requests and listings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.tiffs import make_tiff
from voxelframe.operators import progress as P
from voxelframe.operators import pyramid as PY
from voxelframe.operators import requests as R
from voxelframe.plans.builds import build_layers
from voxelframe.session import _SHARED_CUTS, shares_lineage_cuts, table
from voxelframe.sources import listing as LS

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def schemas(spark, small):
    return {name: table(spark, small, name).schema for name in ("stack_jobs", "source_files", "plane_marks")}


def jobs_df(spark, schemas, *rows):
    base = {f.name: None for f in schemas["stack_jobs"].fields}
    full = [{**base, "channel_index": 0, "submitted_at": T0, "out_dir": "/out", **r} for r in rows]
    return spark.createDataFrame(full, schemas["stack_jobs"])


def files_df(spark, schemas, *rows):
    full = [(p, T0, len(c), c) for p, c in rows]
    return spark.createDataFrame(full, schemas["source_files"])


PLANE = make_tiff(np.arange(12, dtype=np.uint16).reshape(3, 4))


def test_glob_lists_tif_names_only(spark, schemas):
    jobs = jobs_df(spark, schemas, dict(layer_id="s", kind="stitched", source_dir="/d", layer_name="s"))
    names = ["a.tif", "etif", "d.tiff", "G.TIF", "._x.tif", "_u.tif", "empty.tif", "sub/b.tif"]
    files = files_df(spark, schemas, *[(f"/d/{n}", b"" if n == "empty.tif" else PLANE) for n in names],
                     ("/d/a.tif", PLANE))
    rows = {r.path: r.empty for r in LS.list_stack_files(jobs, files).collect()}
    assert rows == {"/d/a.tif": False, "/d/etif": False, "/d/_u.tif": False, "/d/empty.tif": True}


def test_planes_are_ranked_in_byte_order(spark, schemas):
    jobs = jobs_df(spark, schemas, dict(layer_id="s", kind="stitched", source_dir="/d", layer_name="s"))
    files = files_df(spark, schemas, *[(f"/d/{n}.tif", PLANE) for n in ("z10", "z2", "Z3", "z1")])
    got = [r.path for r in LS.index_slices(jobs, files).orderBy("z").collect()]
    assert got == ["/d/Z3.tif", "/d/z1.tif", "/d/z10.tif", "/d/z2.tif"]


def test_leaf_stack_is_the_first_folder_without_subfolders(spark, schemas):
    jobs = jobs_df(spark, schemas, dict(layer_id="c", kind="corrected", source_dir="/c", layer_name="c"))
    files = files_df(spark, schemas, ("/c/b/x/1.tif", PLANE), ("/c/a/y/1.tif", PLANE), ("/c/a/y/2.tif", PLANE),
                     ("/c/a/1.tif", PLANE))
    row = LS.find_leaf_stack(jobs, files).collect()[0]
    assert (row.stack_dir, row.n_files) == ("/c/a/y", 2)


def test_pending_is_every_index_except_distinct_marks(spark, schemas):
    jobs = jobs_df(spark, schemas, dict(layer_id="s", kind="stitched", source_dir="/d", layer_name="s",
                                         objective="4x", z_step_um=2.0, size_x=4, size_y=3, size_z=5))
    files = files_df(spark, schemas, *[(f"/d/{i}.tif", PLANE) for i in range(5)])
    marks = spark.createDataFrame(
        [("s", "z", m, T0) for m in ("0", "2", "02", "9", "3.tmp", "-1")], schemas["plane_marks"]
    )
    got = sorted(r.idx for r in P.pending_planes(jobs, files, marks).collect())
    assert got == [1, 3, 4]


def test_objective_resolution_truncates_microns(spark, schemas):
    jobs = jobs_df(
        spark, schemas,
        dict(layer_id="a", kind="stitched", source_dir="/a", layer_name="a", objective="4x", z_step_um=1.001),
        dict(layer_id="b", kind="raw", source_dir="/b", layer_name="b", objective="1.3x", z_step_um=2.5),
    )
    got = {r.layer_id: (r.res_x, r.res_y, r.res_z) for r in R.objective_resolution(jobs).collect()}
    assert got == {"a": (1630, 1630, 1000), "b": (5000, 5000, 2500)}


def test_atlas_priority_depends_on_kind(spark, schemas):
    jobs = jobs_df(
        spark, schemas,
        dict(layer_id="r", kind="registered", source_dir="/r", layer_name="r", atlas_name="Allen and Princeton"),
        dict(layer_id="d", kind="downsized", source_dir="/d", layer_name="d", atlas_name="Allen and Princeton"),
        dict(layer_id="p", kind="downsized", source_dir="/p", layer_name="p", atlas_name="PAXINOS rat"),
    )
    got = {r.layer_id: (r.res_x, r.res_y, r.res_z) for r in R.atlas_resolution(jobs).collect()}
    assert got == {"r": (20000, 20000, 20000), "d": (19230, 19230, 19230), "p": (7692, 76923, 7692)}


@pytest.mark.parametrize(
    "extent, factors",
    [
        ((2160, 2560, 1271), ["221", "222", "222", "222", "222"]),
        ((4096, 512, 512), ["211", "211", "211", "222", "222"]),
        ((300, 200, 200), ["211", "222", "222", "222", "222"]),
        ((299, 200, 200), ["222", "222", "222", "222", "222"]),
        ((100, 400, 1000), ["112", "122", "122", "222", "222"]),
        ((1024, 1024, 1), ["221", "221", "221", "221", "221"]),
    ],
)
def test_adaptive_factors(spark, extent, factors):
    ext = spark.createDataFrame([("L", *extent)], "layer_id string, size_x int, size_y int, size_z int")
    rows = PY.adaptive_factors(ext).orderBy("mip").collect()
    assert [f"{r.fx}{r.fy}{r.fz}" for r in rows] == factors


def test_validation_reports_unsupported_objective(spark, schemas):
    jobs = jobs_df(spark, schemas, dict(layer_id="s", kind="stitched", source_dir="/d", layer_name="s",
                                         objective=" 4X", z_step_um=2.0, size_x=4, size_y=3, size_z=1))
    files = files_df(spark, schemas, ("/d/0.tif", PLANE))
    rules = {r.rule for r in R.validate_requests(jobs, files).filter(F.col("blocking")).collect()}
    assert "objective" in rules


def test_a_build_lists_and_probes_its_sources_once(spark, schemas):
    good = dict(kind="stitched", objective="4x", z_step_um=2.0)
    jobs = jobs_df(spark, schemas, dict(good, layer_id="s", source_dir="/d", layer_name="s"),
                   dict(good, layer_id="rejected", source_dir="/e", layer_name="e", objective="9x"))
    files = files_df(spark, schemas, ("/d/a.tif", PLANE), ("/d/b.tif", PLANE), ("/e/a.tif", PLANE))
    marks = spark.createDataFrame([], schemas["plane_marks"])

    class Decoded(Exception):
        pass

    def store(df, name):
        if name == "mip0_planes":
            raise Decoded(df.select("layer_id", "z0").collect(), [set(stored.columns) for _, _, stored in _SHARED_CUTS.get()])
        return df

    with pytest.raises(Decoded) as stop:
        shares_lineage_cuts(build_layers)(jobs, files, marks, ("stitched",), "/unused", store)
    planes, tables = stop.value.args
    assert sorted(map(tuple, planes)) == [("s", 0), ("s", 1)]
    assert sum("_local" in columns for columns in tables) == 1
    assert sum("n_pages" in columns for columns in tables) == 1
