"""Jobs over a folder of tables: each function takes (spark, folder) and returns its result.

The folder holds the request, listing, progress, store and atlas tables as parquet files
(``stack_jobs``, ``source_files``, ``plane_marks``, ``layer_docs``, ``chunk_files``,
``atlas_terms``, ``cohort_members``). Jobs that write layers put them in a fresh folder
inside the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.operators import atlas as A
from voxelframe.operators import chunks as ch
from voxelframe.operators import labels as L
from voxelframe.operators import mesh as M
from voxelframe.operators import progress as P
from voxelframe.operators import pyramid as PY
from voxelframe.operators import requests as R
from voxelframe.plans import builds as B
from voxelframe.plans import resumable as RB
from voxelframe.session import materializer, run_folder, shares_lineage_cuts, table
from voxelframe.sources import ingest as I
from voxelframe.sources import listing as LS
from voxelframe.sources import store as S
from voxelframe.streaming import arrivals as AR
from voxelframe.streaming import trackers as TR
from voxelframe.streaming.runner import table_stream


class Tables:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getattr__(self, name: str) -> DataFrame:
        return table(self.spark, self.folder, name)


def _t(spark, folder) -> Tables:
    return Tables(spark, folder)


def _side_table(spark, name: str, df: DataFrame) -> DataFrame:
    """Store a report as its own parquet table in a fresh run folder and return the stored copy."""
    return materializer(run_folder(spark, name))(df, name)


# --- listing and requests -------------------------------------------------------------

@shares_lineage_cuts
def list_stack_files(spark, folder):
    """Slice files a '*tif' glob finds in each stack request's folder, with their length."""
    t = _t(spark, folder)
    return LS.list_stack_files(t.stack_jobs, t.source_files).select("layer_id", "path", "length", "empty")


@shares_lineage_cuts
def find_leaf_stack(spark, folder):
    """For nested acquisition trees, the first folder without subfolders, which holds the slices."""
    t = _t(spark, folder)
    return LS.find_leaf_stack(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def select_sheet_channel(spark, folder):
    """Raw requests' files of the requested light sheet and channel only."""
    t = _t(spark, folder)
    return LS.select_sheet_channel(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def index_slices(spark, folder):
    """Plane index of every slice file: its rank in byte order of path, numbers never parsed."""
    t = _t(spark, folder)
    return LS.index_slices(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def resolve_source_paths(spark, folder):
    """Input location and output layer path of every request, from its parameters."""
    return R.resolve_source_paths(_t(spark, folder).stack_jobs)


@shares_lineage_cuts
def validate_requests(spark, folder):
    """Violations of every request, stored as their own table so builds of valid requests go on."""
    t = _t(spark, folder)
    return _side_table(spark, "violations", R.validate_requests(t.stack_jobs, t.source_files))


@shares_lineage_cuts
def infer_extents(spark, folder):
    """Voxel extent of requests that do not declare one, measured from their files."""
    t = _t(spark, folder)
    return R.infer_extents(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def objective_resolution(spark, folder):
    """Voxel size in nm of microscope requests from the objective and the z step."""
    return R.objective_resolution(_t(spark, folder).stack_jobs)


@shares_lineage_cuts
def atlas_resolution(spark, folder):
    """Voxel size of registered and downsized volumes from the atlas named in the request."""
    return R.atlas_resolution(_t(spark, folder).stack_jobs)


@shares_lineage_cuts
def adaptive_pyramid_factors(spark, folder):
    """Per-level factors for mips 1-5 that pull each volume's voxel counts towards a cube."""
    t = _t(spark, folder)
    jobs = t.stack_jobs.filter(F.col("kind").isin("corrected", "labels_adaptive"))
    return PY.adaptive_factors(R.infer_extents(jobs, t.source_files))


@shares_lineage_cuts
def extent_audit(spark, folder):
    """Declared extent of each request against what its files actually hold."""
    t = _t(spark, folder)
    declared = t.stack_jobs.filter(
        F.col("kind").isin(*C.STACK_KINDS) & F.col("size_x").isNotNull() & F.col("size_y").isNotNull()
        & F.col("size_z").isNotNull()
    )
    actual = R.measured_extents(declared, t.source_files)
    out = declared.join(actual, "layer_id").select(
        "layer_id",
        *[declared[f"size_{a}"].alias(f"declared_{a}") for a in "xyz"],
        *[actual[f"size_{a}"].alias(f"actual_{a}") for a in "xyz"],
    )
    return out.withColumn("matches", (F.col("declared_x") == F.col("actual_x")) & (F.col("declared_y") == F.col("actual_y"))
                          & (F.col("declared_z") == F.col("actual_z")))


# --- progress -------------------------------------------------------------------------

@shares_lineage_cuts
def pending_planes(spark, folder):
    """Plane indices each accepted request still has to do: all except the distinct finished ones."""
    t = _t(spark, folder)
    return P.pending_planes(t.stack_jobs, t.source_files, t.plane_marks)


@shares_lineage_cuts
def bind_pending_slices(spark, folder):
    """Each pending plane index paired with the file that supplies it."""
    t = _t(spark, folder)
    return P.bind_pending_slices(t.stack_jobs, t.source_files, t.plane_marks)


@shares_lineage_cuts
def filter_planes_in_bounds(spark, folder):
    """Plane indices below both the depth and the number of planes the input supplies."""
    t = _t(spark, folder)
    return P.filter_planes_in_bounds(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def stale_progress_marks(spark, folder):
    """Finished planes whose file changed after the plane was marked, so they can be rebuilt."""
    t = _t(spark, folder)
    return P.stale_progress_marks(t.stack_jobs, t.source_files, t.plane_marks)


@shares_lineage_cuts
def resume_stack_ingest(spark, folder):
    """Plane files a restarted ingest must still read, given the progress marks."""
    t = _t(spark, folder)
    return P.resume_stack_ingest(t.stack_jobs, t.source_files, t.plane_marks)


@shares_lineage_cuts
def layer_build_status(spark, folder):
    """One status line per request: violations, depth, planes done and pending, bad files."""
    t = _t(spark, folder)
    jobs, files, marks = t.stack_jobs, t.source_files, t.plane_marks
    viol = R.validate_requests(jobs, files).groupBy("layer_id").agg(F.count(F.lit(1)).alias("n_violations"))
    depths = P.request_depths(jobs, files)
    done = P.counted_marks(marks, depths).groupBy("layer_id").agg(F.count(F.lit(1)).alias("n_done"))
    pend = P.pending_planes(jobs, files, marks).groupBy("layer_id").agg(F.count(F.lit(1)).alias("n_pending"))
    bad = I.quarantine_source_files(jobs, files).groupBy("layer_id").agg(F.count(F.lit(1)).alias("n_bad_files"))
    out = (
        jobs.select("layer_id").join(viol, "layer_id", "left").join(depths.select("layer_id", "depth"), "layer_id", "left")
        .join(done, "layer_id", "left").join(pend, "layer_id", "left").join(bad, "layer_id", "left")
    )
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_violations", "n_done", "n_pending", "n_bad_files")}
    return out.withColumns(cols).select(
        "layer_id", "n_violations", "depth", "n_done", "n_pending", "n_bad_files",
        ((F.col("n_violations") == 0) & (F.col("n_pending") == 0)).alias("ready"),
    )


# --- decoding ---------------------------------------------------------------------------

@shares_lineage_cuts
def decode_slice_planes(spark, folder):
    """Every listed slice file decoded into a plane of unsigned 16-bit voxels, with its statistics."""
    t = _t(spark, folder)
    return I.decode_slice_planes(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def decode_volume_pages(spark, folder):
    """Every page of every 3-D file decoded as plane z = page number, with its statistics."""
    t = _t(spark, folder)
    return I.decode_volume_pages(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def cast_samples_uint16(spark, folder):
    """Per request, what the plain uint16 cast did to the decoded samples."""
    t = _t(spark, folder)
    return I.cast_samples_uint16(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def quarantine_source_files(spark, folder):
    """Files that cannot be ingested, stored as a quarantine table; the other files go on."""
    t = _t(spark, folder)
    return _side_table(spark, "quarantine", I.quarantine_source_files(t.stack_jobs, t.source_files))


@shares_lineage_cuts
def slice_voxels(spark, folder):
    """Every ingested voxel of every stack as one row (the flat voxel form)."""
    t = _t(spark, folder)
    return I.slice_voxels(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def flip_label_planes(spark, folder):
    """Fixed-atlas label planes mirrored top to bottom, with their statistics."""
    t = _t(spark, folder)
    return I.flip_label_planes(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def reslice_along_y(spark, folder):
    """Paxinos-registered volumes cut into x-z planes, one per y, with their statistics."""
    t = _t(spark, folder)
    return I.reslice_along_y(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def tile_ingest_grid(spark, folder):
    """Every ingested plane cut on the 1024 x 1024 x 1 ingest grid, with chunk statistics."""
    t = _t(spark, folder)
    return I.tile_ingest_grid(t.stack_jobs, t.source_files)


@shares_lineage_cuts
def plane_intensity_profile(spark, folder):
    """Intensity per plane of every image request, flagging dim planes."""
    t = _t(spark, folder)
    jobs = t.stack_jobs.filter(F.col("kind").isin("raw", "stitched", "blended", "corrected"))
    planes = I.stack_planes(jobs, t.source_files).filter(F.col("reason").isNull())
    prof = planes.select(
        "layer_id", "z", (F.col("sum_v") / F.col("n_samples")).alias("mean_v"), "max_v", "n_saturated"
    )
    med = prof.groupBy("layer_id").agg(F.median("mean_v").alias("_median"))
    return prof.join(med, "layer_id").select(
        "layer_id", "z", "mean_v", "max_v", F.col("n_saturated").cast("bigint"),
        (F.col("mean_v") < F.lit(0.5) * F.col("_median")).alias("dim"),
    )


def _image_chunks(t: Tables) -> DataFrame:
    jobs = t.stack_jobs.filter(F.col("kind").isin(*C.IMAGE_KINDS))
    stacks = I.planes_to_chunks(I.stack_planes(jobs.filter(F.col("kind").isin(*C.STACK_KINDS)), t.source_files))
    vols = I.planes_to_chunks(I.volume_planes(jobs.filter(F.col("kind").isin(*C.VOLUME_KINDS)), t.source_files))
    return stacks.unionByName(vols)


@shares_lineage_cuts
def approx_display_range(spark, folder):
    """Low and high intensity percentiles of each image layer, for the viewer's contrast window."""
    return L.display_range(_image_chunks(_t(spark, folder)))


def _label_volumes(t: Tables, flip_fixed: bool) -> DataFrame:
    """Label stacks and annotation volumes keyed by layer_id, stored segmentations keyed by layer_path."""
    jobs = t.stack_jobs
    fixed = I.planes_to_chunks(I.stack_planes(jobs.filter(F.col("kind") == "labels_fixed"), t.source_files))
    if flip_fixed:
        fixed = I._flip_rows(fixed)
    adaptive = I.planes_to_chunks(I.stack_planes(jobs.filter(F.col("kind") == "labels_adaptive"), t.source_files))
    mesh = I.planes_to_chunks(I.volume_planes(jobs.filter(F.col("kind") == "atlas_mesh"), t.source_files))
    scales = S.read_layer_docs(t.layer_docs).filter((F.col("mip") == 0) & (F.col("layer_type") == "segmentation"))
    stored = S.stored_chunks(t.layer_docs, t.chunk_files).join(
        scales.select(F.col("layer_path").alias("layer_id")), "layer_id", "left_semi"
    )
    return fixed.unionByName(adaptive).unionByName(mesh).unionByName(stored)


@shares_lineage_cuts
def approx_label_count(spark, folder):
    """Approximate number of distinct labels in each segmentation volume, within 5%."""
    out = L.approx_label_count(_label_volumes(_t(spark, folder), flip_fixed=False))
    return out.select(F.col("layer_id").alias("volume"), F.col("n_voxels").cast("bigint"),
                      F.col("approx_labels").cast("bigint"))


@shares_lineage_cuts
def label_bounding_boxes(spark, folder):
    """Bounding box and voxel count of every label in every segmentation volume."""
    out = L.label_census(_label_volumes(_t(spark, folder), flip_fixed=True)).filter(F.col("label") > 0)
    return out.select(F.col("layer_id").alias("volume"), "label", F.col("n_voxels").cast("bigint"),
                      "x_min", "x_max", "y_min", "y_max", "z_min", "z_max")


# --- stored layers ----------------------------------------------------------------------

@shares_lineage_cuts
def read_layer_docs(spark, folder):
    """Scales of the winning documents; unparsable documents are reported in their own table."""
    docs = _t(spark, folder).layer_docs
    _side_table(spark, "unparsable-docs", S.unparsable_docs(docs))
    return S.read_layer_docs(docs)


@shares_lineage_cuts
def chunk_storage_summary(spark, folder):
    """Bytes each level of each stored layer takes, the compressed share and the ratio to raw voxels."""
    t = _t(spark, folder)
    return S.storage_summary(t.layer_docs, t.chunk_files)


@shares_lineage_cuts
def read_stored_chunks(spark, folder):
    """Statistics of every readable mip-0 chunk; unreadable chunks are reported in their own table."""
    t = _t(spark, folder)
    _side_table(spark, "unreadable-chunks", S.chunk_integrity_report(t.layer_docs, t.chunk_files))
    return S.read_stored_chunks(t.layer_docs, t.chunk_files)


@shares_lineage_cuts
def missing_chunk_report(spark, folder):
    """Chunks a stored layer's metadata promises but the store does not hold."""
    t = _t(spark, folder)
    return S.missing_chunk_report(t.layer_docs, t.chunk_files)


@shares_lineage_cuts
def chunk_integrity_report(spark, folder):
    """Chunk files that cannot be read, stored as a quarantine table before regridding or pooling."""
    t = _t(spark, folder)
    return _side_table(spark, "chunk-quarantine", S.chunk_integrity_report(t.layer_docs, t.chunk_files))


@shares_lineage_cuts
def stored_layer_inventory(spark, folder):
    """What each stored layer's metadata promises against what its chunk files hold."""
    t = _t(spark, folder)
    return S.stored_layer_inventory(t.layer_docs, t.chunk_files)


def _complete(spark, folder, layer_type=None):
    t = _t(spark, folder)
    store = materializer(run_folder(spark, "levels"))
    chunks, scales = S.complete_mip0(t.layer_docs, t.chunk_files, layer_type)
    scales = store(scales, "scales")
    chunks = store(chunks, "mip0")
    return chunks, scales, store


def _scale_json() -> F.Column:
    return F.to_json(F.struct(
        F.col("scale_key").alias("key"), F.col("encoding"),
        F.array("res_x", "res_y", "res_z").alias("resolution"),
        F.array(F.lit(0), F.lit(0), F.lit(0)).alias("voxel_offset"),
        F.array(F.array("chunk_x", "chunk_y", "chunk_z")).alias("chunk_sizes"),
        F.array("size_x", "size_y", "size_z").alias("size"),
    ))


def _level_scales(scales0: DataFrame, levels) -> DataFrame:
    """Scale rows of mip 0 and of every pooled level: resolution times the factor, size and chunk from the params."""
    cols = ["layer_id", "mip", "encoding", *[f"{p}_{a}" for p in ("size", "res", "chunk") for a in "xyz"]]
    rows = [scales0.select(*cols)]
    prev = scales0.select("layer_id", "res_x", "res_y", "res_z")
    for mip, (_, params) in enumerate(levels, start=1):
        cur = params.join(prev, "layer_id").select(
            "layer_id", F.lit(mip).alias("mip"), F.lit("raw").alias("encoding"),
            *[F.col(f"s{a}").alias(f"size_{a}") for a in "xyz"],
            *[(F.col(f"res_{a}") * F.col(f"f{a}")).cast("bigint").alias(f"res_{a}") for a in "xyz"],
            *[F.col(f"c{a}").alias(f"chunk_{a}") for a in "xyz"],
        )
        rows.append(cur)
        prev = cur.select("layer_id", "res_x", "res_y", "res_z")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("scale_key", F.concat_ws("_", *[F.col(f"res_{a}").cast("string") for a in "xyz"]))


def _publish_levels(docs: DataFrame, scale_rows: DataFrame, written, root: str, store, final_path=None) -> None:
    """Write level chunks, then republish each layer's info with its scales (all other keys kept).

    ``written`` is a list of (chunks, compress); ``scale_rows`` lists every scale the new document
    holds, keyed by layer_id = stored layer path. ``final_path`` maps a stored path to the path the
    layer is written under (default: the same path).
    """
    target = final_path(F.col("layer_id")) if final_path is not None else F.col("layer_id")
    layers = scale_rows.select("layer_id", "mip", target.alias("layer_path"), "scale_key")
    for i, (chunks, compress) in enumerate(written):
        store(S.write_chunks(chunks, layers, root, compress=compress), f"receipts_{i}")
    patches = scale_rows.groupBy("layer_id").agg(
        F.array_sort(F.collect_list(F.struct("mip", _scale_json().alias("j")))).alias("s")
    ).select(
        F.col("layer_id").alias("layer_path"),
        F.concat(F.lit('{"scales": ['), F.array_join(F.transform("s", lambda e: e["j"]), ","), F.lit("]}")).alias("patch"),
    )
    info = A.patch_layer_info(docs, patches)
    target_doc = final_path(F.col("layer_path")) if final_path is not None else F.col("layer_path")
    # Metadata goes out only after every chunk above is stored.
    S.write_documents(info.select(
        F.col("layer_path").alias("layer_id"), target_doc.alias("layer_path"), F.lit("info").alias("name"),
        F.col("info").alias("doc"),
    ), root).count()


@shares_lineage_cuts
def rechunk_stored_layer(spark, folder):
    """Regrid staging layers to 128x128x64 chunks and write them, with their info, under the final
    layer path (the staging path without its '_rechunkme' suffix) in a fresh output folder."""
    chunks, scales, store = _complete(spark, folder)
    todo = scales.filter(
        (F.col("chunk_x") != C.PYRAMID_CHUNK[0]) | (F.col("chunk_y") != C.PYRAMID_CHUNK[1]) | (F.col("chunk_z") != C.PYRAMID_CHUNK[2])
    )
    regridded = store(ch.regrid(chunks.join(todo.select("layer_id"), "layer_id", "left_semi"), C.PYRAMID_CHUNK), "regridded")
    new_scales = todo.withColumns({f"chunk_{a}": F.lit(v) for a, v in zip("xyz", C.PYRAMID_CHUNK)})
    _publish_levels(_t(spark, folder).layer_docs, new_scales, [(regridded, False)], run_folder(spark, "rechunked"), store,
                    final_path=lambda c: F.regexp_replace(c, "_rechunkme$", ""))
    return ch.summary(ch.chunk_stats(regridded), "layer_path")


def _one_level(spark, folder, layer_type):
    chunks, scales, _ = _complete(spark, folder, layer_type)
    ext = PY.with_method(scales)
    params = PY.level_params(ext, PY._fixed(ext, (2, 2, 1)), C.PYRAMID_CHUNK)
    level = ch.pool_level(chunks, params)
    return I.voxels(level).select(F.col("layer_id").alias("layer_path"), "x", "y", "z", "v")


@shares_lineage_cuts
def downsample_mean_level(spark, folder):
    """The next level of each stored image layer: the floored mean of every 2 x 2 x 1 cell."""
    return _one_level(spark, folder, "image")


@shares_lineage_cuts
def downsample_mode_level(spark, folder):
    """The next level of each stored segmentation: the most frequent label of every 2 x 2 x 1 cell."""
    return _one_level(spark, folder, "segmentation")


def _pyramid(spark, folder, layer_type, make_levels, compress):
    """Pool levels of complete stored layers, write them and add their scales to each layer's info."""
    chunks, scales, store = _complete(spark, folder, layer_type)
    levels = make_levels(chunks, PY.with_method(scales), materialize=store)
    _publish_levels(_t(spark, folder).layer_docs, _level_scales(scales, levels),
                    [(lv, compress) for lv, _ in levels], run_folder(spark, "pyramid"), store)
    return PY.level_stats(levels, "layer_path")


@shares_lineage_cuts
def pyramid_inplane_levels(spark, folder):
    """Mips 1-4 of each stored image layer in one pass, halving x and y; levels and scales written."""
    return _pyramid(spark, folder, "image", PY.inplane_levels, compress=True)


@shares_lineage_cuts
def pyramid_fixed_levels(spark, folder):
    """Mips 1-5 of each stored segmentation with fixed factors, each pooled from the one before."""
    return _pyramid(spark, folder, "segmentation", PY.fixed_levels, compress=True)


@shares_lineage_cuts
def pyramid_adaptive_levels(spark, folder):
    """Mips 1-5 of each stored layer with factors chosen from its shape, each from the one before."""
    return _pyramid(spark, folder, None, PY.adaptive_levels, compress=True)


def _segment_faces(spark, folder):
    chunks, scales, store = _complete(spark, folder, "segmentation")
    return store(M.segment_faces(chunks, scales), "faces"), chunks, scales


@shares_lineage_cuts
def mesh_segment_faces(spark, folder):
    """Blocky surface of every label of each stored segmentation, per 256-voxel block."""
    faces, _, _ = _segment_faces(spark, folder)
    return faces.select(F.col("layer_id").alias("layer_path"), "label", "fragment_name",
                        F.col("n_faces").cast("bigint"), "area_nm2")


@shares_lineage_cuts
def mesh_manifests(spark, folder):
    """For each label of each stored segmentation, its mesh fragments; manifests are written."""
    faces, _, scales = _segment_faces(spark, folder)
    manifests = M.mesh_manifests(faces)
    root = run_folder(spark, "meshes")
    M.write_manifests(manifests, scales.select("layer_id", F.col("layer_id").alias("layer_path")), root).count()
    return manifests.select(F.col("layer_id").alias("layer_path"), "label", "manifest_key", "fragments")


@shares_lineage_cuts
def write_mesh_files(spark, folder):
    """Mesh fragments as binary vertices and triangles, then one manifest per label; receipts."""
    faces, chunks, scales = _segment_faces(spark, folder)
    root = run_folder(spark, "meshes")
    layers = scales.withColumn("layer_path", F.col("layer_id"))
    store = materializer(root + "/_receipts")
    receipts = store(M.write_fragments(chunks, layers, root), "fragments")
    # Manifests are written only after every fragment file exists.
    M.write_manifests(M.mesh_manifests(faces), layers, root).count()
    return receipts.select(F.col("layer_id").alias("layer_path"), "fragment_name", "n_triangles", "n_bytes")


# --- atlas and cohorts ------------------------------------------------------------------

@shares_lineage_cuts
def simplified_label_meshes(spark, folder):
    """Smooth, simplified viewer meshes of every label of every complete stored segmentation.

    Each label's blocky surface in a 256-voxel block is smoothed and simplified, written as a
    fragment under the layer's ``mesh/`` folder, and listed in the label's manifest.
    """
    _, chunks, scales = _segment_faces(spark, folder)
    root = run_folder(spark, "smooth-meshes")
    layers = scales.withColumn("layer_path", F.col("layer_id"))
    store = materializer(root + "/_receipts")
    frags = store(M.simplified_fragments(chunks, layers, root), "fragments")
    # Manifests are written only after every fragment file exists.
    M.write_manifests(M.mesh_manifests(frags), layers, root).count()
    return frags.select(F.col("layer_id").alias("layer_path"), "label", "fragment_name", "n_vertices",
                        "n_triangles", "n_blocky_triangles", "area_nm2")


@shares_lineage_cuts
def segment_properties_table(spark, folder):
    """Each atlas's label names, one per label, as the viewer's property sidecar lists them."""
    return A.segment_properties_table(_t(spark, folder).atlas_terms)


@shares_lineage_cuts
def atlas_ancestry(spark, folder):
    """Every label-ancestor pair of each atlas hierarchy, with the shortest depth."""
    return A.atlas_ancestry(_t(spark, folder).atlas_terms, materialize=materializer(run_folder(spark, "ancestry")))


@shares_lineage_cuts
def attach_cohort_segment_properties(spark, folder):
    """Cohort animals' atlas layers get their atlas's label properties and a link to them."""
    t = _t(spark, folder)
    layers = A.cohort_layers(t.cohort_members, t.layer_docs, t.atlas_terms)
    root = run_folder(spark, "cohorts")
    linked = layers.filter(F.col("status") == "linked")
    sidecars = linked.join(A.segment_properties_docs(t.atlas_terms), "atlas").select(
        F.col("layer_path").alias("layer_id"), "layer_path", F.lit("segment_properties/info").alias("name"), "doc"
    )
    S.write_documents(sidecars, root).count()
    patched = A.patch_layer_info(t.layer_docs, A.cohort_patches(t.cohort_members))
    S.write_documents(patched.select(F.col("layer_path").alias("layer_id"), "layer_path", F.lit("info").alias("name"),
                                     F.col("info").alias("doc")), root).count()
    return layers.select("dataset", "animal_id", "layer_path", "status", "n_properties")


@shares_lineage_cuts
def patch_layer_info(spark, folder):
    """Upsert cohort keys into stored layer documents and write them back with sorted keys."""
    t = _t(spark, folder)
    run = run_folder(spark, "patched")
    patched = materializer(run)(A.patch_layer_info(t.layer_docs, A.cohort_patches(t.cohort_members)), "docs")
    S.write_documents(patched.select(F.col("layer_path").alias("layer_id"), "layer_path", F.lit("info").alias("name"),
                                     F.col("info").alias("doc")), run + "/layers").count()
    return A.patched_summary(patched)


def _cohort_counts(t: Tables, complete_only: bool) -> DataFrame:
    layers = A.cohort_layers(t.cohort_members, t.layer_docs, t.atlas_terms).filter(F.col("status") == "linked")
    scales = S.complete_layers(t.layer_docs, t.chunk_files) if complete_only else S.read_layer_docs(t.layer_docs).filter(F.col("mip") == 0)
    measured = layers.join(scales, "layer_path", "left_semi").select("layer_path")
    counts = L.merged_labels(S.measure_stored_chunks(t.layer_docs, t.chunk_files, measured, L.label_rows, L.LABEL_SCHEMA))
    scales = scales.withColumnRenamed("layer_path", "layer_id")
    return counts.join(scales.select("layer_id", "res_x", "res_y", "res_z"), "layer_id").join(
        layers.select(F.col("layer_path").alias("layer_id"), "dataset", "animal_id", "atlas"), "layer_id"
    )


def _mm3(n):
    return n.cast("double") * F.col("res_x") * F.col("res_y") * F.col("res_z") / F.lit(1e18)


@shares_lineage_cuts
def cohort_label_census(spark, folder):
    """Voxels of every label in each cohort animal's atlas layer, with the label's name."""
    t = _t(spark, folder)
    counts = _cohort_counts(t, complete_only=True)
    names = A.segment_properties_table(t.atlas_terms)
    return counts.join(names, ["atlas", "label"], "left").select(
        "dataset", "animal_id", "label", F.col("n_voxels").cast("bigint"), _mm3(F.col("n_voxels")).alias("volume_mm3"), "name"
    )


@shares_lineage_cuts
def hierarchy_rollup_census(spark, folder):
    """Voxel counts rolled up the label hierarchy, so each region includes its subregions."""
    t = _t(spark, folder)
    counts = _cohort_counts(t, complete_only=True).filter(F.col("label") > 0)
    anc = A.atlas_ancestry(t.atlas_terms, materialize=materializer(run_folder(spark, "ancestry")))
    rolled = counts.join(anc.select("atlas", "label", "ancestor"), ["atlas", "label"], "left").withColumn(
        "region", F.coalesce("ancestor", "label")
    )
    return rolled.groupBy("dataset", "animal_id", "region", "res_x", "res_y", "res_z").agg(
        F.sum("n_voxels").alias("n_voxels_total")
    ).filter(F.col("n_voxels_total") > 0).select(
        "dataset", "animal_id", "region", F.col("n_voxels_total").cast("bigint"), _mm3(F.col("n_voxels_total")).alias("volume_mm3")
    )


@shares_lineage_cuts
def unnamed_labels_report(spark, folder):
    """Labels present in cohort layers that their atlas does not name."""
    t = _t(spark, folder)
    counts = _cohort_counts(t, complete_only=False).filter(F.col("label") > 0)
    names = A.segment_properties_table(t.atlas_terms).select("atlas", "label")
    return counts.join(names, ["atlas", "label"], "left_anti").select(
        F.col("layer_id").alias("layer_path"), "label", "atlas", F.col("n_voxels").cast("bigint")
    )


# --- builds -----------------------------------------------------------------------------

def _build(spark, folder, kinds, ingest_only=False) -> B.BuildResult:
    t = _t(spark, folder)
    run = run_folder(spark, "build")
    return B.build_layers(t.stack_jobs, t.source_files, t.plane_marks, kinds, run + "/layers",
                          materializer(run + "/work"), ingest_only=ingest_only)


@shares_lineage_cuts
def build_raw_image_layer(spark, folder):
    """Raw light-sheet requests built into image layers with mips 0-4, resuming after marks."""
    return _build(spark, folder, ("raw",)).stats


@shares_lineage_cuts
def build_stitched_image_layer(spark, folder):
    """Stitched stacks built into image layers with mips 0-4 at their declared extent."""
    return _build(spark, folder, ("stitched",)).stats


@shares_lineage_cuts
def build_blended_image_layer(spark, folder):
    """Blended stacks built into image layers with mips 0-4 at their declared extent."""
    return _build(spark, folder, ("blended",)).stats


@shares_lineage_cuts
def build_downsized_image_layer(spark, folder):
    """Downsized 3-D volumes built into one-level image layers at atlas resolution / 1.3."""
    return _build(spark, folder, ("downsized",)).stats


@shares_lineage_cuts
def build_registered_image_layer(spark, folder):
    """Registered 3-D volumes built into one-level image layers at atlas resolution."""
    return _build(spark, folder, ("registered",)).stats


@shares_lineage_cuts
def build_fixed_label_layer(spark, folder):
    """Annotation stacks built into mirrored segmentations with a fixed six-level mode pyramid."""
    return _build(spark, folder, ("labels_fixed",)).stats


@shares_lineage_cuts
def build_corrected_image_layer(spark, folder):
    """Nested corrected stacks built into image layers with six shape-adaptive levels."""
    return _build(spark, folder, ("corrected",)).stats


@shares_lineage_cuts
def build_adaptive_label_layer(spark, folder):
    """Annotation stacks built into segmentations with six shape-adaptive mode levels."""
    return _build(spark, folder, ("labels_adaptive",)).stats


@shares_lineage_cuts
def build_atlas_mesh_layer(spark, folder):
    """3-D annotation volumes built into segmentations tagged Allen, with a mesh per label."""
    return _build(spark, folder, ("atlas_mesh",)).extra["mesh"]


def resume_builds_in_place(spark, folder):
    """Stack builds stopped half-way, finished and repeated in one output folder; progress and totals after each run."""
    t, root = _t(spark, folder), run_folder(spark, "resumed")
    store = materializer(run_folder(spark, "resumed-work"))
    results = []
    for number, share in enumerate((0.5, 1.0, 1.0), start=1):
        run = shares_lineage_cuts(RB.resume_builds)(t.stack_jobs, t.source_files, root, store, share)
        progress = shares_lineage_cuts(RB.folder_progress)(t.stack_jobs, t.source_files, root, run)
        results.append(store(progress.withColumn("run", F.lit(number)), f"progress-{number}"))
    return reduce(DataFrame.unionByName, results).select("layer_id", "run", "n_written", "n_marked", "n_voxels", "sum_v", "checksum")


@shares_lineage_cuts
def record_plane_progress(spark, folder):
    """Ingest every accepted request's mip 0 and return the progress marks, earlier ones kept."""
    return _build(spark, folder, C.STACK_KINDS + C.VOLUME_KINDS, ingest_only=True).progress


@shares_lineage_cuts
def publish_layer_info(spark, folder):
    """Build every accepted request; each layer's info and provenance go out after all its chunks.

    Returns the published scale rows.
    """
    result = _build(spark, folder, C.STACK_KINDS + C.VOLUME_KINDS)
    return B.publish_rows(result.scales)


@shares_lineage_cuts
def write_layer_chunks(spark, folder):
    """Ingest tiles of every built layer stored as raw chunk files; one receipt per file."""
    t = _t(spark, folder)
    reqs = R.accepted_requests(t.stack_jobs, t.source_files)
    scales = B.layer_scales(reqs, t.source_files).filter(F.col("mip") == 0)
    tiles = ch.cut(I.ingest_chunks(reqs, t.source_files), C.INGEST_CHUNK)
    store = materializer(run_folder(spark, "receipts"))
    return store(S.write_chunks(tiles, scales, run_folder(spark, "layers")), "receipts")


@shares_lineage_cuts
def run_requested_builds(spark, folder):
    """Every request routed to the build for its kind in one job; one outcome per request."""
    t = _t(spark, folder)
    result = _build(spark, folder, C.STACK_KINDS + C.VOLUME_KINDS)
    n_chunks = result.stats.groupBy("layer_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    blocked = result.extra["violations"].filter("blocking").select("layer_id").distinct()
    mips = None
    for kind, n in B.N_MIPS.items():
        cond = F.col("kind") == kind
        mips = F.when(cond, F.lit(n)) if mips is None else mips.when(cond, F.lit(n))
    out = t.stack_jobs.select("layer_id", "kind").join(blocked.withColumn("_rej", F.lit(True)), "layer_id", "left").join(
        n_chunks, "layer_id", "left"
    )
    rejected = F.col("_rej").isNotNull()
    return out.select(
        "layer_id", "kind",
        F.when(rejected, "rejected").otherwise("built").alias("status"),
        F.when(rejected, 0).otherwise(mips).cast("int").alias("n_mips"),
        F.when(rejected, 0).otherwise(F.coalesce("n_chunks", F.lit(0))).cast("bigint").alias("n_chunks"),
    )


# --- streams ------------------------------------------------------------------------------

@shares_lineage_cuts
def stream_layer_completion(spark, folder):
    """Progress marks followed as a stream: per request, planes done and the last mark's time."""
    t = _t(spark, folder)
    marks = table_stream(spark, folder, "plane_marks")
    return TR.layer_completion(spark, marks, t.stack_jobs, t.source_files, run_folder(spark, "layer-completion"))


@shares_lineage_cuts
def stream_late_slices(spark, folder):
    """The file listing followed as a stream: slice files that arrived after their request."""
    t = _t(spark, folder)
    listing = table_stream(spark, folder, "source_files")
    return TR.late_slices(spark, listing, t.stack_jobs, t.source_files, run_folder(spark, "late-slices"))


@shares_lineage_cuts
def stream_chunk_arrivals(spark, folder):
    """Stored chunks followed as a stream: each layer level's completeness against its metadata."""
    t = _t(spark, folder)
    chunks = table_stream(spark, folder, "chunk_files")
    return TR.chunk_arrivals(spark, chunks, t.layer_docs, run_folder(spark, "chunk-arrivals"))


@shares_lineage_cuts
def ingest_arriving_slices(spark, folder):
    """Slice files of raw, stitched and blended requests ingested as they arrive, each once."""
    t = _t(spark, folder)
    arrivals = table_stream(spark, folder, "source_files")
    return AR.ingest_arriving_slices(spark, arrivals, t.stack_jobs, run_folder(spark, "arriving-slices"))
