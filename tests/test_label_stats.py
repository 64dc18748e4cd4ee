"""Label statistics from packed chunks against plain aggregates over the flat voxel form."""

from __future__ import annotations

from pyspark.sql import functions as F

from voxelframe.plans import jobs
from voxelframe.sources.ingest import voxels


def test_bounding_boxes_equal_flat_aggregate(spark, medium):
    t = jobs.Tables(spark, medium)
    flat = voxels(jobs._label_volumes(t, flip_fixed=True)).filter(F.col("v") > 0)
    expected = flat.groupBy(F.col("layer_id").alias("volume"), F.col("v").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.min("z"), F.max("z")
    )
    got = jobs.label_bounding_boxes(spark, medium)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_label_count_is_within_five_percent(spark, medium):
    t = jobs.Tables(spark, medium)
    flat = voxels(jobs._label_volumes(t, flip_fixed=False))
    exact = {r.layer_id: (r.n, r.d) for r in flat.groupBy("layer_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("v").alias("d")).collect()}
    got = jobs.approx_label_count(spark, medium).collect()
    assert got and {r.volume for r in got} == set(exact)
    for r in got:
        n, d = exact[r.volume]
        assert r.n_voxels == n
        assert abs(r.approx_labels - d) <= 0.05 * d


def test_rollup_sums_every_label_under_each_region(spark, medium):
    census = jobs.cohort_label_census(spark, medium).filter(F.col("label") > 0).toPandas()
    members = jobs.Tables(spark, medium).cohort_members.select("dataset", "animal_id", "atlas").distinct().toPandas()
    ancestry = jobs.atlas_ancestry(spark, medium).toPandas()
    rows = census.merge(members, on=["dataset", "animal_id"])
    up = rows.merge(ancestry, on=["atlas", "label"], how="left")
    # Labels the ontology does not know count only for themselves.
    up["region"] = up["ancestor"].fillna(up["label"]).astype(int)
    up = up.drop_duplicates(["dataset", "animal_id", "label", "region"])
    expected = up.groupby(["dataset", "animal_id", "region"], as_index=False)["n_voxels"].sum()
    got = jobs.hierarchy_rollup_census(spark, medium).toPandas()
    merged = expected.merge(got, on=["dataset", "animal_id", "region"], how="outer")
    assert len(merged) == len(expected) == len(got)
    assert (merged["n_voxels"] == merged["n_voxels_total"]).all()


def test_display_range_is_within_one_percent_rank(spark, medium):
    import numpy as np

    flat = voxels(jobs._image_chunks(jobs.Tables(spark, medium))).select("layer_id", "v").toPandas()
    got = jobs.approx_display_range(spark, medium).collect()
    assert got and {r.layer_id for r in got} == set(flat.layer_id)
    for r in got:
        v = np.sort(flat.v[flat.layer_id == r.layer_id].to_numpy())
        n = len(v)
        assert r.n_voxels == n
        for q, value in ((0.005, r.p005), (0.995, r.p995)):
            lo, hi = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right") - 1
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
