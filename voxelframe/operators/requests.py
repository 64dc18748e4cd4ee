"""Per-request derivations: input paths, voxel sizes, extents and validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.session import cut_lineage
from voxelframe.sources.decode import probe_files
from voxelframe.sources.listing import file_listing, indexed_stack_files


def _two_digits(col: Column) -> Column:
    return F.when(col.isNotNull(), F.format_string("%02d", col))


def resolve_source_paths(jobs: DataFrame) -> DataFrame:
    """Input location and output layer path of each request: layer_id, source_path, layer_path."""
    kind, src, sub = F.col("kind"), F.col("source_dir"), F.col("subfolder")
    nn = _two_digits(F.col("channel_index"))
    source_path = (
        F.when(kind == "downsized", F.concat(src, F.lit("/"), sub, F.lit("_resized_ch"), nn, F.lit(C.DOWNSIZED_SUFFIX)))
        .when(
            kind == "registered",
            F.when(F.col("channel_role") == "regch", F.concat(src, F.lit("/" + C.REGISTERED_REG_FILE))).otherwise(
                F.concat(src, F.lit("/"), sub, F.lit("_resized_ch"), nn, F.lit("/" + C.REGISTERED_CELL_FILE))
            ),
        )
        .when(kind == "atlas_mesh", F.concat(src, F.lit("/" + C.ATLAS_MESH_FILE)))
        .otherwise(src)
    )
    return jobs.select(
        "layer_id",
        source_path.alias("source_path"),
        F.concat(F.col("out_dir"), F.lit("/"), F.col("layer_name")).alias("layer_path"),
    )


def _usable_z(col: Column) -> Column:
    return col.isNotNull() & (col > 0) & ~F.isnan(col)


def _z_nm(col: Column) -> Column:
    """Microns to whole nanometres, truncated in binary floating point (1.001 gives 1000)."""
    return (col.cast("double") * F.lit(1000.0)).cast("bigint")


def objective_resolution(jobs: DataFrame) -> DataFrame:
    """Voxel size in nm of microscope requests: layer_id, res_x, res_y, res_z (null when unusable)."""
    kind, obj, zs = F.col("kind"), F.col("objective"), F.col("z_step_um")
    xy = None
    # Annotation stacks have fixed in-plane sizes; other kinds take their objective's (exact name).
    xy = F.when(kind == "labels_fixed", F.lit(C.LABELS_FIXED_XY_NM))
    xy = xy.when(kind == "labels_adaptive", F.lit(C.LABELS_ADAPTIVE_NM[0]))
    for name, nm in C.OBJECTIVE_XY_NM.items():
        xy = xy.when(obj == name, F.lit(nm))
    z = F.when(kind == "labels_adaptive", F.lit(C.LABELS_ADAPTIVE_NM[2])).when(_usable_z(zs), _z_nm(zs))
    ok = xy.isNotNull() & z.isNotNull()
    return jobs.filter(kind.isin(*C.STACK_KINDS)).select(
        "layer_id",
        F.when(ok, xy).cast("bigint").alias("res_x"),
        F.when(ok, F.when(kind == "labels_adaptive", F.lit(C.LABELS_ADAPTIVE_NM[1])).otherwise(xy)).cast("bigint").alias("res_y"),
        F.when(ok, z).cast("bigint").alias("res_z"),
    )


def _atlas_match(kind: str) -> Column:
    name = F.lower(F.col("atlas_name"))
    out = None
    for key in C.ATLAS_ORDER[kind]:
        cond = name.contains(key)
        out = F.when(cond, F.lit(key)) if out is None else out.when(cond, F.lit(key))
    return out


def atlas_resolution(jobs: DataFrame) -> DataFrame:
    """Voxel size of registered and downsized volumes from the first atlas key in the name.

    Downsized volumes are resampled by 1.3: each size is divided, rounded to one decimal, truncated.
    Columns: layer_id, atlas, res_x, res_y, res_z, slice_axis.
    """
    kind = F.col("kind")
    atlas = F.when(kind == "registered", _atlas_match("registered")).when(kind == "downsized", _atlas_match("downsized"))
    out = jobs.filter(kind.isin("registered", "downsized")).withColumn("atlas", atlas)
    cols = []
    for axis in range(3):
        base = None
        for key, sizes in C.ATLAS_NM.items():
            cond = F.col("atlas") == key
            base = F.when(cond, F.lit(sizes[axis])) if base is None else base.when(cond, F.lit(sizes[axis]))
        scaled = F.when(
            kind == "downsized", F.bround(base.cast("double") / F.lit(C.DOWNSIZE_FACTOR), 1).cast("bigint")
        ).otherwise(base.cast("bigint"))
        cols.append(scaled.alias("res_" + "xyz"[axis]))
    axis = F.when(F.col("atlas") == C.Y_SLICED_ATLAS, F.lit("y")).otherwise(F.lit("z"))
    return out.select("layer_id", "atlas", *cols, axis.alias("slice_axis"))


def request_resolution(jobs: DataFrame) -> DataFrame:
    """Voxel size and slicing axis of every request: layer_id, res_x, res_y, res_z, slice_axis."""
    micro = objective_resolution(jobs).withColumn("slice_axis", F.lit("z"))
    atlas = atlas_resolution(jobs).drop("atlas")
    mesh = jobs.filter(F.col("kind") == "atlas_mesh").select(
        "layer_id", *[F.lit(s).cast("bigint").alias("res_" + a) for a, s in zip("xyz", C.ATLAS_NM["allen"])],
        F.lit("z").alias("slice_axis"),
    )
    return micro.unionByName(atlas).unionByName(mesh)


def volume_sources(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """3-D requests whose source file is listed: layer_id, path, length, modification_time, _src."""
    paths = resolve_source_paths(jobs.filter(F.col("kind").isin(*C.VOLUME_KINDS)))
    listing = file_listing(files)
    return paths.join(listing, paths.source_path == listing.path).select(
        "layer_id", "path", "length", "modification_time", "_src"
    )


def probed_sources(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """``probe_files`` of every file that feeds a request, stored, so that no step opens the files again for it."""
    sources = indexed_stack_files(jobs, files).select("path", "_src").unionByName(volume_sources(jobs, files).select("path", "_src"))
    return cut_lineage(probe_files(sources, files))


def measured_extents(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Extent each request's files actually hold, ignoring declared sizes.

    Stacks: width and height of the decodable plane with the smallest path, depth the file count.
    Volumes: width, height and page count of the source file.
    Columns: layer_id, size_x, size_y, size_z, n_files.
    """
    stacks = indexed_stack_files(jobs, files)
    probes = probed_sources(jobs, files)
    first = (
        stacks.join(probes.filter(F.col("reason").isNull()), ["path", "_src"])
        .groupBy("layer_id")
        .agg(F.min_by(F.struct("width", "height"), F.col("path")).alias("wh"))
    )
    n_files = stacks.groupBy("layer_id").agg(F.count(F.lit(1)).alias("n_files"))
    stack_ext = first.join(n_files, "layer_id").select(
        "layer_id", F.col("wh.width").alias("size_x"), F.col("wh.height").alias("size_y"),
        F.col("n_files").cast("int").alias("size_z"), "n_files",
    )
    vols = volume_sources(jobs, files)
    vol_ext = (
        vols.join(probes, ["path", "_src"])
        .filter(F.col("reason").isNull() | (F.col("reason") == "nan"))
        .select("layer_id", F.col("width").alias("size_x"), F.col("height").alias("size_y"),
                F.col("n_pages").alias("size_z"), F.lit(1).cast("bigint").alias("n_files"))
    )
    return cut_lineage(stack_ext.unionByName(vol_ext))


_ALWAYS_MEASURED = ("corrected", "labels_fixed", "labels_adaptive") + C.VOLUME_KINDS


def infer_extents(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Extent of requests that do not declare one (or whose kind always measures it)."""
    needs = jobs.filter(
        F.col("kind").isin(*_ALWAYS_MEASURED)
        | (F.col("kind").isin(*C.STACK_KINDS) & (F.col("size_x").isNull() | F.col("size_y").isNull() | F.col("size_z").isNull()))
    ).select("layer_id")
    return measured_extents(jobs, files).join(needs, "layer_id", "left_semi").select("layer_id", "size_x", "size_y", "size_z")


def effective_extents(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Extent a build uses: declared sizes where the kind takes them, else measured.

    Columns: layer_id, kind, size_x, size_y, size_z, n_files (null when nothing is listed).
    """
    m = measured_extents(jobs, files)
    kind = F.col("kind")
    measured_only = kind.isin(*_ALWAYS_MEASURED)
    return jobs.join(m, "layer_id", "left").select(
        "layer_id",
        "kind",
        *[
            F.when(measured_only, m["size_" + a]).otherwise(F.coalesce(jobs["size_" + a], m["size_" + a])).alias("size_" + a)
            for a in "xyz"
        ],
        "n_files",
    )


NON_BLOCKING_RULES = ("empty_file", "short_stack", "mixed_sizes")


def validate_requests(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """One row per broken rule of each request: layer_id, rule, detail, blocking."""
    kind, obj, zs = F.col("kind"), F.col("objective"), F.col("z_step_um")
    checks: list[tuple[str, Column, Column]] = []
    obj_bad = None
    for k, allowed in C.KIND_OBJECTIVES.items():
        cond = (kind == k) & (obj.isNull() | ~obj.isin(*allowed))
        obj_bad = cond if obj_bad is None else obj_bad | cond
    checks.append(("objective", obj_bad, F.concat(F.lit("unsupported objective "), F.coalesce(obj, F.lit("null")))))
    checks.append((
        "z_step",
        kind.isin("raw", "stitched", "blended", "corrected", "labels_fixed") & ~F.coalesce(_usable_z(zs), F.lit(False)),
        F.concat(F.lit("unusable z step "), F.coalesce(zs.cast("string"), F.lit("null"))),
    ))
    extent_bad = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"size_{a}") <= 0, F.lit(False)) for a in "xyz"])
    checks.append(("extent", extent_bad, F.concat_ws(" x ", *[F.col(f"size_{a}").cast("string") for a in "xyz"])))
    name = F.lower(F.col("atlas_name"))
    known = reduce(lambda a, b: a | b, [name.contains(k) for k in C.ATLAS_NM])
    checks.append((
        "atlas",
        kind.isin("downsized", "registered") & ~F.coalesce(known, F.lit(False)),
        F.concat(F.lit("no known atlas in "), F.coalesce(F.col("atlas_name"), F.lit("null"))),
    ))

    stacks = indexed_stack_files(jobs, files)
    probes = probed_sources(jobs, files)
    per_stack = (
        stacks.join(jobs.select("layer_id", "size_z"), "layer_id")
        .join(probes, ["path", "_src"], "left")
        .groupBy("layer_id")
        .agg(
            F.count(F.lit(1)).alias("n_listed"),
            F.sum(F.when((F.col("length") == 0) & ((F.col("size_z").isNull()) | (F.col("z") < F.col("size_z"))), 1).otherwise(0)).alias("n_empty"),
            F.countDistinct(F.when(F.col("reason").isNull(), F.struct("width", "height"))).alias("n_shapes"),
        )
    )
    vols = volume_sources(jobs, files)
    vol_state = (
        vols.join(probes, ["path", "_src"])
        .groupBy("layer_id")
        .agg(F.max((F.col("reason") == "nan").cast("int")).alias("has_nan"))
    )
    base = jobs.join(per_stack, "layer_id", "left").join(vol_state.withColumn("_vol", F.lit(True)), "layer_id", "left")
    is_stack, is_vol = kind.isin(*C.STACK_KINDS), kind.isin(*C.VOLUME_KINDS)
    checks.append((
        "missing_source",
        (is_stack & (F.coalesce(F.col("n_listed"), F.lit(0)) == 0)) | (is_vol & F.col("_vol").isNull()),
        F.lit("no matched input file"),
    ))
    checks.append(("empty_file", is_stack & (F.col("n_empty") > 0), F.concat(F.col("n_empty").cast("string"), F.lit(" empty plane files"))))
    checks.append((
        "short_stack",
        is_stack & F.col("size_z").isNotNull() & (F.coalesce(F.col("n_listed"), F.lit(0)) < F.col("size_z")),
        F.format_string("%d planes for declared depth %d", F.coalesce(F.col("n_listed"), F.lit(0)), F.col("size_z")),
    ))
    checks.append(("mixed_sizes", is_stack & (F.col("n_shapes") > 1), F.concat(F.col("n_shapes").cast("string"), F.lit(" plane sizes"))))
    checks.append(("bad_samples", is_vol & (F.col("has_nan") == 1), F.lit("NaN or infinite samples")))

    rows = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.alias("detail"))) for rule, cond, detail in checks])
    return cut_lineage(
        base.select("layer_id", F.explode(F.array_compact(rows)).alias("v"))
        .select("layer_id", F.col("v.rule").alias("rule"), F.col("v.detail").alias("detail"))
        .withColumn("blocking", ~F.col("rule").isin(*NON_BLOCKING_RULES))
    )


def accepted_requests(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Requests with no blocking violation."""
    blocked = validate_requests(jobs, files).filter("blocking").select("layer_id").distinct()
    return jobs.join(blocked, "layer_id", "left_anti")


# Reference SQL (DuckDB, over the tables as views) for the request catalog.

# Input location and layer path of every request.
SOURCE_PATHS_SQL = """
SELECT layer_id,
    CASE kind
        WHEN 'downsized' THEN source_dir || '/' || subfolder || '_resized_ch' || printf('%02d', channel_index)
            || '_resampledforelastix.tif'
        WHEN 'registered' THEN CASE WHEN channel_role = 'regch' THEN source_dir || '/result.1.tif'
            ELSE source_dir || '/' || subfolder || '_resized_ch' || printf('%02d', channel_index) || '/result.tif' END
        WHEN 'atlas_mesh' THEN source_dir || '/annotation_25um_16bit_hierarch_labels.tif'
        ELSE source_dir
    END AS source_path,
    out_dir || '/' || layer_name AS layer_path
FROM stack_jobs
"""

# Voxel size of microscope requests from the objective (x, y) and the z step (z), null when unusable.
OBJECTIVE_RESOLUTION_SQL = """
WITH r AS (
    SELECT layer_id,
        CASE WHEN kind = 'labels_fixed' THEN 5000
             WHEN kind = 'labels_adaptive' THEN 1866
             WHEN objective = '4x' THEN 1630
             WHEN objective = '1.3x' THEN 5000
             WHEN objective = '1.1x' THEN 5909
             WHEN objective = '3.6x' THEN 1866 END AS xy,
        CASE WHEN kind = 'labels_adaptive' THEN 10000
             WHEN z_step_um > 0 AND NOT isnan(z_step_um) THEN CAST(trunc(z_step_um * 1000.0) AS BIGINT) END AS z
    FROM stack_jobs
    WHERE kind IN ('raw', 'stitched', 'blended', 'corrected', 'labels_fixed', 'labels_adaptive')
)
SELECT layer_id,
    CAST(CASE WHEN xy IS NOT NULL AND z IS NOT NULL THEN xy END AS BIGINT) AS res_x,
    CAST(CASE WHEN xy IS NOT NULL AND z IS NOT NULL THEN xy END AS BIGINT) AS res_y,
    CAST(CASE WHEN xy IS NOT NULL AND z IS NOT NULL THEN z END AS BIGINT) AS res_z
FROM r
"""

# Voxel size of registered and downsized volumes from the first atlas key found in the name.
ATLAS_RESOLUTION_SQL = """
WITH m AS (
    SELECT layer_id, kind,
        CASE WHEN kind = 'registered' THEN
            CASE WHEN contains(lower(atlas_name), 'princeton') THEN 'princeton'
                 WHEN contains(lower(atlas_name), 'allen') THEN 'allen'
                 WHEN contains(lower(atlas_name), 'paxinos') THEN 'paxinos' END
        ELSE
            CASE WHEN contains(lower(atlas_name), 'allen') THEN 'allen'
                 WHEN contains(lower(atlas_name), 'princeton') THEN 'princeton'
                 WHEN contains(lower(atlas_name), 'paxinos') THEN 'paxinos' END
        END AS atlas
    FROM stack_jobs
    WHERE kind IN ('registered', 'downsized')
),
sizes(atlas, x, y, z) AS (
    VALUES ('princeton', 20000, 20000, 20000), ('allen', 25000, 25000, 25000), ('paxinos', 10000, 100000, 10000)
)
SELECT m.layer_id, m.atlas,
    CAST(CASE WHEN m.kind = 'downsized' THEN trunc(round(s.x::DOUBLE / 1.3, 1)) ELSE s.x END AS BIGINT) AS res_x,
    CAST(CASE WHEN m.kind = 'downsized' THEN trunc(round(s.y::DOUBLE / 1.3, 1)) ELSE s.y END AS BIGINT) AS res_y,
    CAST(CASE WHEN m.kind = 'downsized' THEN trunc(round(s.z::DOUBLE / 1.3, 1)) ELSE s.z END AS BIGINT) AS res_z,
    CASE WHEN m.atlas = 'paxinos' THEN 'y' ELSE 'z' END AS slice_axis
FROM m LEFT JOIN sizes s ON s.atlas = m.atlas
"""
