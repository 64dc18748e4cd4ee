"""Resume bookkeeping: which planes are done, which are still to do, and which marks are stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.operators.requests import accepted_requests, effective_extents, request_resolution
from voxelframe.sources.listing import STACK_FOLDERS_CTE, indexed_stack_files


def request_depths(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Planes along each request's slicing axis: layer_id, kind, axis, depth, n_available.

    depth is the declared or measured size_z, or the height for volumes sliced along y;
    n_available is how many planes the input can supply.
    """
    ext = effective_extents(jobs, files)
    axes = request_resolution(jobs).select("layer_id", "slice_axis")
    joined = ext.join(axes, "layer_id", "left").withColumn("axis", F.coalesce(F.col("slice_axis"), F.lit("z")))
    is_y = F.col("axis") == "y"
    depth = F.when(is_y, F.col("size_y")).otherwise(F.col("size_z"))
    is_vol = F.col("kind").isin(*C.VOLUME_KINDS)
    available = F.when(is_vol & F.col("n_files").isNotNull(), depth).otherwise(F.col("n_files"))
    return joined.select("layer_id", "kind", "axis", depth.cast("int").alias("depth"), available.cast("int").alias("n_available"))


def counted_marks(marks: DataFrame, depths: DataFrame) -> DataFrame:
    """Marks that count: axis matches, all decimal digits ('007' is 7), below the depth.

    Repeated marks count once. Columns: layer_id, axis, idx, marked_at (latest), n_marks.
    """
    digits = F.col("mark").rlike("^[0-9]+$")
    value = F.when(digits, F.expr("try_cast(mark as bigint)"))
    return (
        marks.withColumn("_v", value)
        .join(depths.select("layer_id", "axis", "depth"), ["layer_id", "axis"])
        .filter(F.col("_v").isNotNull() & (F.col("_v") < F.col("depth")))
        .groupBy("layer_id", "axis", F.col("_v").cast("int").alias("idx"))
        .agg(F.max("marked_at").alias("marked_at"), F.count(F.lit(1)).alias("n_marks"))
    )


def _all_planes(depths: DataFrame) -> DataFrame:
    """One row per (layer_id, axis, idx) for idx in 0..depth-1; layers without a depth give none."""
    d = depths.filter(F.col("depth").isNotNull() & (F.col("depth") > 0))
    return d.select("layer_id", "axis", F.explode(F.sequence(F.lit(0), F.col("depth") - 1)).alias("idx"), "n_available")


def accepted_depths(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """request_depths of the requests that validation does not reject."""
    accepted = accepted_requests(jobs, files)
    return request_depths(jobs, files).join(accepted.select("layer_id"), "layer_id", "left_semi")


def pending_planes(jobs: DataFrame, files: DataFrame, marks: DataFrame) -> DataFrame:
    """Plane indices still to do for each accepted request: layer_id, axis, idx."""
    depths = accepted_depths(jobs, files)
    done = counted_marks(marks, depths).select("layer_id", "axis", "idx")
    return _all_planes(depths).join(done, ["layer_id", "axis", "idx"], "left_anti").select("layer_id", "axis", "idx")


def bind_pending_slices(jobs: DataFrame, files: DataFrame, marks: DataFrame) -> DataFrame:
    """Pending z indices paired with the file at that rank: layer_id, z, path."""
    pending = pending_planes(jobs, files, marks).filter(F.col("axis") == "z")
    index = indexed_stack_files(jobs, files).select("layer_id", F.col("z").alias("idx"), "path")
    return pending.join(index, ["layer_id", "idx"]).select("layer_id", F.col("idx").alias("z"), "path")


def filter_planes_in_bounds(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Indices below both the depth and the number of available planes: layer_id, axis, idx, in_stack."""
    planes = _all_planes(request_depths(jobs, files))
    return planes.filter(F.col("idx") < F.col("n_available")).select(
        "layer_id", "axis", "idx", F.lit(True).alias("in_stack")
    )


def stack_marks(jobs: DataFrame, files: DataFrame, marks: DataFrame) -> DataFrame:
    """Counted z marks of stack requests joined to the plane file at that rank."""
    depths = request_depths(jobs, files).filter(F.col("kind").isin(*C.STACK_KINDS))
    counted = counted_marks(marks.filter(F.col("axis") == "z"), depths)
    return counted.join(
        indexed_stack_files(jobs, files).select("layer_id", F.col("z").alias("idx"), "path", "modification_time"),
        ["layer_id", "idx"],
    )


def stale_progress_marks(jobs: DataFrame, files: DataFrame, marks: DataFrame) -> DataFrame:
    """Done planes whose file changed after the latest mark: layer_id, z, path, marked_at, modification_time."""
    return (
        stack_marks(jobs, files, marks)
        .filter(F.col("modification_time") > F.col("marked_at"))
        .select("layer_id", F.col("idx").alias("z"), "path", "marked_at", "modification_time")
    )


def resume_stack_ingest(jobs: DataFrame, files: DataFrame, marks: DataFrame) -> DataFrame:
    """Plane files a restarted ingest must still read: existing planes below the depth without a counted mark."""
    depths = request_depths(jobs, files).filter(F.col("kind").isin(*C.STACK_KINDS))
    done = counted_marks(marks.filter(F.col("axis") == "z"), depths).select("layer_id", F.col("idx").alias("z"))
    index = indexed_stack_files(jobs, files).join(depths.select("layer_id", "depth"), "layer_id")
    return (
        index.filter(F.col("z") < F.col("depth"))
        .join(done, ["layer_id", "z"], "left_anti")
        .select("layer_id", "z", "path")
    )


# Reference SQL (DuckDB, over the tables as views): plane files a restarted ingest must still read.
# Depth is the declared size_z, or the file count where the kind always measures or none is declared.
RESUME_STACK_INGEST_SQL = "WITH" + STACK_FOLDERS_CTE + """,
idx AS (
    SELECT layer_id, row_number() OVER (PARTITION BY layer_id ORDER BY path) - 1 AS z, path
    FROM listed WHERE kind <> 'raw' OR sheet_channel
),
n AS (SELECT layer_id, count(*) AS n_files FROM idx GROUP BY layer_id),
depth AS (
    SELECT j.layer_id,
        CASE WHEN j.kind IN ('corrected', 'labels_fixed', 'labels_adaptive') THEN n.n_files
             ELSE coalesce(j.size_z, n.n_files) END AS depth
    FROM stack_jobs j JOIN n USING (layer_id)
),
marks AS (
    SELECT DISTINCT layer_id, TRY_CAST(mark AS BIGINT) AS z
    FROM plane_marks WHERE axis = 'z' AND regexp_full_match(mark, '[0-9]+')
)
SELECT i.layer_id, CAST(i.z AS INTEGER) AS z, i.path
FROM idx i JOIN depth d USING (layer_id)
WHERE i.z < d.depth AND NOT EXISTS (SELECT 1 FROM marks m WHERE m.layer_id = i.layer_id AND m.z = i.z)
"""
