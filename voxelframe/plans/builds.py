"""Layer builds: request rows in, stored multi-resolution layers out, many layers per job.

Every build is the same chain, parameterised per kind by the ``layer_scales`` table:

    decode planes -> fit to the extent (and flip) -> mip-0 chunks -> write them
    -> record progress -> pool each level from the one before, storing it first -> publish info

The per-layer scale table (one row per layer and mip) drives both the pooling parameters and
the published metadata, so they cannot disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.operators import chunks as ch
from voxelframe.operators import labels as L
from voxelframe.operators import mesh as M
from voxelframe.operators import progress as P
from voxelframe.operators import pyramid as PY
from voxelframe.operators import requests as R
from voxelframe.session import cut_lineage
from voxelframe.sources import ingest as I
from voxelframe.sources import store as S
from voxelframe.sources.listing import indexed_stack_files

# Pyramid shape per kind: (levels, factor rule, mean pooled from mip 0 directly).
INPLANE_KINDS = ("raw", "stitched", "blended")
ADAPTIVE_KINDS = ("corrected", "labels_adaptive")
REGRID_KINDS = ("corrected", "labels_fixed", "labels_adaptive")
N_MIPS = {"raw": 5, "stitched": 5, "blended": 5, "corrected": 6, "labels_fixed": 6, "labels_adaptive": 6,
          "downsized": 1, "registered": 1, "atlas_mesh": 1}


def _scale_key() -> F.Column:
    return F.concat_ws("_", F.col("res_x").cast("string"), F.col("res_y").cast("string"), F.col("res_z").cast("string"))


def layer_scales(jobs: DataFrame, files: DataFrame, layers: DataFrame | None = None) -> DataFrame:
    """Every scale of every request's layer, or of ``layers`` (layer_id): layer_id, kind, layer_path, mip, layer_type, method,
    fx, fy, fz (factor that made the mip), size_*, res_*, chunk_*, scale_key."""
    ext = R.effective_extents(jobs, files).drop("n_files")
    if layers is not None:
        ext = ext.join(layers, "layer_id", "left_semi")
    res = R.request_resolution(jobs)
    paths = R.resolve_source_paths(jobs).select("layer_id", "layer_path")
    kind = F.col("kind")
    base = ext.join(res, "layer_id").join(paths, "layer_id").filter(
        F.col("size_x").isNotNull() & F.col("res_x").isNotNull()
    )
    is_label = kind.isin(*C.LABEL_KINDS)
    y_sliced = F.col("slice_axis") == "y"
    chunk0 = [
        F.when(kind.isin(*REGRID_KINDS), F.lit(C.PYRAMID_CHUNK[i]))
        .when(y_sliced, F.lit(C.INGEST_CHUNK_Y[i]))
        .otherwise(F.lit(C.INGEST_CHUNK[i]))
        for i in range(3)
    ]
    mip0 = base.select(
        "layer_id", "kind", "layer_path", F.lit(0).alias("mip"),
        F.when(is_label, "segmentation").otherwise("image").alias("layer_type"),
        F.when(is_label, "mode").otherwise("mean").alias("method"),
        *[F.lit(1).alias(f"f{a}") for a in "xyz"],
        *[F.col(f"size_{a}").cast("int").alias(f"size_{a}") for a in "xyz"],
        *[F.col(f"res_{a}").cast("bigint").alias(f"res_{a}") for a in "xyz"],
        *[c.alias(f"chunk_{a}") for c, a in zip(chunk0, "xyz")],
    )
    return with_levels(mip0)


def with_levels(mip0: DataFrame) -> DataFrame:
    """``layer_scales`` of layers whose mip-0 rows are given, each level by the rule of its kind."""
    kind = F.col("kind")
    mip0 = cut_lineage(mip0)
    adaptive = PY.adaptive_factors(mip0.filter(kind.isin(*ADAPTIVE_KINDS)).select("layer_id", "size_x", "size_y", "size_z"))
    levels = [mip0]
    prev = mip0
    for mip in range(1, 6):
        k = F.col("kind")
        fixed = [
            F.when(k.isin(*INPLANE_KINDS), F.lit(v)).when(k == "labels_fixed", F.lit(v if mip == 1 or a != "z" else 2))
            for v, a in zip((2, 2, 1), "xyz")
        ]
        step = prev.filter(k.isin(*(INPLANE_KINDS if mip <= 4 else ()), "labels_fixed", *ADAPTIVE_KINDS)).join(
            adaptive.filter(F.col("mip") == mip).select("layer_id", *[F.col(f"f{a}").alias(f"_a{a}") for a in "xyz"]),
            "layer_id", "left",
        )
        f = [F.coalesce(fixed[i], F.col(f"_a{a}")) for i, a in enumerate("xyz")]
        chunk = [
            F.when(k.isin(*ADAPTIVE_KINDS) & F.lit(mip > 1), f[i] * 64).otherwise(F.lit(C.PYRAMID_CHUNK[i]))
            for i in range(3)
        ]
        nxt = step.select(
            "layer_id", "kind", "layer_path", F.lit(mip).alias("mip"), "layer_type", "method",
            *[f[i].cast("int").alias(f"f{a}") for i, a in enumerate("xyz")],
            *[F.floor((F.col(f"size_{a}") + f[i] - 1) / f[i]).cast("int").alias(f"size_{a}") for i, a in enumerate("xyz")],
            *[(F.col(f"res_{a}") * f[i]).cast("bigint").alias(f"res_{a}") for i, a in enumerate("xyz")],
            *[chunk[i].cast("int").alias(f"chunk_{a}") for i, a in enumerate("xyz")],
        )
        levels.append(nxt)
        prev = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return cut_lineage(out.withColumn("scale_key", _scale_key()))


def publish_rows(scales: DataFrame) -> DataFrame:
    """The published scale rows: layer_id, mip, layer_type, scale_key, sizes, resolutions, chunk sizes."""
    return scales.select(
        "layer_id", "mip", "layer_type", "scale_key",
        "size_x", "size_y", "size_z", "res_x", "res_y", "res_z", "chunk_x", "chunk_y", "chunk_z",
    )


def info_documents(scales: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """One ``info`` and one ``provenance`` document per layer: layer_id, layer_path, name, doc.

    Layers start at voxel 0 unless ``scales`` has the columns offset_x, offset_y and offset_z.
    """
    scale = F.struct(
        F.col("scale_key").alias("key"), F.lit("raw").alias("encoding"),
        F.array("res_x", "res_y", "res_z").alias("resolution"),
        F.array(*(F.col(f"offset_{a}") if f"offset_{a}" in scales.columns else F.lit(0) for a in "xyz")).alias("voxel_offset"),
        F.array(F.array("chunk_x", "chunk_y", "chunk_z")).alias("chunk_sizes"),
        F.array("size_x", "size_y", "size_z").alias("size"),
    )
    per_layer = scales.groupBy("layer_id", "layer_path", "layer_type", "kind").agg(
        F.array_sort(F.collect_list(F.struct("mip", scale.alias("s")))).alias("_s")
    )
    cols = [
        F.col("layer_type").alias("type"), F.lit("uint16").alias("data_type"), F.lit(1).alias("num_channels"),
        F.transform("_s", lambda e: e["s"]).alias("scales"),
    ]
    if extra is not None:
        per_layer = per_layer.join(extra, "layer_id", "left")
        cols += [F.col(c) for c in extra.columns if c != "layer_id"]
    info = per_layer.select("layer_id", "layer_path", F.lit("info").alias("name"), F.to_json(F.struct(*cols)).alias("doc"))
    prov = per_layer.select(
        "layer_id", "layer_path", F.lit("provenance").alias("name"),
        F.to_json(F.struct(F.concat(F.lit("voxelframe build of a "), F.col("kind"), F.lit(" request")).alias("description"),
                           F.array().cast("array<string>").alias("owners"))).alias("doc"),
    )
    return info.unionByName(prov)


def mip0_planes(jobs: DataFrame, files: DataFrame, scales: DataFrame) -> DataFrame:
    """Planes of every built layer at mip 0, fitted to its extent, as read (not yet mirrored).

    Stacks give one plane per index below the depth; volumes one per page.
    """
    s0 = scales.filter(F.col("mip") == 0)
    layers = s0.select("layer_id")
    stacks = I.planes_to_chunks(I.stack_planes(jobs, files, layers=layers))
    vols = I.planes_to_chunks(I.volume_planes(jobs, files, layers))
    return ch.fit_planes(stacks.unionByName(vols), s0)


def orient_planes(planes: DataFrame, scales: DataFrame) -> DataFrame:
    """Planes as stored: fixed-atlas label stacks are mirrored top to bottom, others pass through."""
    fixed = scales.filter((F.col("mip") == 0) & (F.col("kind") == "labels_fixed")).select("layer_id", "size_y")
    flipped = I.flip_y(planes.join(fixed.select("layer_id"), "layer_id", "left_semi"), fixed)
    return planes.join(fixed.select("layer_id"), "layer_id", "left_anti").unionByName(flipped)


def mip0_chunks(planes: DataFrame, scales: DataFrame) -> DataFrame:
    """Stored mip-0 chunks: ingest tiles, x-z strips for y-sliced volumes, or 128x128x64 boxes."""
    s0 = scales.filter(F.col("mip") == 0)
    tiles = ch.cut(planes.join(s0.filter((F.col("chunk_z") == 1)).select("layer_id"), "layer_id", "left_semi"), C.INGEST_CHUNK)
    strips = ch.regrid(planes.join(s0.filter(F.col("chunk_y") == 1).select("layer_id"), "layer_id", "left_semi"), C.INGEST_CHUNK_Y, s0)
    boxes = ch.regrid(planes.join(s0.filter((F.col("chunk_z") == C.PYRAMID_CHUNK[2]) & (F.col("chunk_y") != 1)).select("layer_id"),
                                  "layer_id", "left_semi"), C.PYRAMID_CHUNK, s0)
    return tiles.unionByName(strips).unionByName(boxes)


def stored_planes(chunks: DataFrame, planes: DataFrame) -> DataFrame:
    """The decoded planes that each mip-0 chunk holds: layer_id, x0, y0, z0, chunk_name, axis, idx.

    Strips of y-sliced volumes hold one x-z plane, ingest tiles one plane, boxes up to 64.
    """
    boxes = chunks.select("layer_id", "x0", "y0", "z0", "ny", "nz", ch.chunk_name_col().alias("chunk_name"), "axis")
    along_y = F.col("axis") == "y"
    first = F.when(along_y, F.col("y0")).otherwise(F.col("z0"))
    count = F.when(along_y, F.col("ny")).otherwise(F.col("nz"))
    members = boxes.withColumn("idx", F.explode(F.sequence(first, first + count - 1))).drop("ny", "nz")
    decoded = planes.select("layer_id", F.col("z0").alias("idx")).distinct()
    along_z = members.filter(~along_y).join(decoded, ["layer_id", "idx"], "left_semi")
    return along_z.unionByName(members.filter(along_y))


def progress_updates(pending: DataFrame, receipts: DataFrame, reqs: DataFrame, files: DataFrame) -> DataFrame:
    """Pending planes every one of whose chunks has a receipt: layer_id, axis, idx, source_path."""
    done = receipts.select("layer_id", F.substring_index("name", "/", -1).alias("chunk_name"), F.lit(1).alias("_ok"))
    per_plane = pending.join(done, ["layer_id", "chunk_name"], "left").groupBy("layer_id", "axis", "idx").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_ok").alias("_written")
    )
    slices = indexed_stack_files(reqs, files).select("layer_id", F.col("z").alias("idx"), F.col("path").alias("_slice"))
    volumes = R.volume_sources(reqs, files).groupBy("layer_id").agg(F.min("path").alias("_volume"))
    return (
        per_plane.filter(F.col("_n") == F.col("_written"))
        .join(slices, ["layer_id", "idx"], "left").join(volumes, "layer_id", "left")
        .select("layer_id", "axis", "idx", F.coalesce("_slice", "_volume").alias("source_path"))
    )


def store_levels(chunks0: DataFrame, scales: DataFrame, root: str, store) -> list[DataFrame]:
    """Pool mip 0 to all levels of ``scales``, each stored and written before the next; statistics per level, mip 0 first."""
    s0 = scales.filter(F.col("mip") == 0)
    stats = [ch.chunk_stats(chunks0)]
    level = chunks0
    for mip in range(1, (scales.agg(F.max("mip")).first()[0] or 0) + 1):
        params = scales.filter(F.col("mip") == mip).select(
            "layer_id", "method", "fx", "fy", "fz",
            *[F.col(f"chunk_{a}").alias(f"c{a}") for a in "xyz"], *[F.col(f"size_{a}").alias(f"s{a}") for a in "xyz"],
        )
        exact = params.join(s0.filter(F.col("kind").isin(*INPLANE_KINDS)).select("layer_id"), "layer_id", "left_semi")
        other = params.join(s0.filter(~F.col("kind").isin(*INPLANE_KINDS)).select("layer_id"), "layer_id", "left_semi")
        # In-plane pyramids pool exact sums, so each level is the mean over its mip-0 cell.
        nxt = ch.pool_level(level.join(exact.select("layer_id"), "layer_id", "left_semi"), exact, exact=True).unionByName(
            ch.pool_level(level.join(other.select("layer_id"), "layer_id", "left_semi").select(*ch.GRID_COLS), other)
        )
        nxt = store(nxt, f"mip{mip}")
        store(S.write_chunks(nxt, scales.filter(F.col("mip") == mip), root, compress=True), f"receipts_mip{mip}")
        stats.append(ch.chunk_stats(nxt))
        level = nxt
    return stats


def store_layers(planes: DataFrame, scales: DataFrame, root: str, store) -> DataFrame:
    """Write whole layers from their fitted and oriented planes, metadata last; chunk statistics of all levels."""
    chunks0 = store(mip0_chunks(planes, scales), "mip0")
    store(S.write_chunks(chunks0, scales.filter(F.col("mip") == 0), root), "receipts_mip0")
    stats = store_levels(chunks0, scales, root, store)
    S.write_documents(info_documents(scales), root).count()
    return ch.summary(reduce(DataFrame.unionByName, stats))


class BuildResult:
    """What one build run produced: chunk statistics, receipts, progress and published documents."""

    def __init__(self, stats: DataFrame, progress: DataFrame, scales: DataFrame, extra: dict[str, DataFrame]):
        self.stats, self.progress, self.scales, self.extra = stats, progress, scales, extra


def build_layers(jobs: DataFrame, files: DataFrame, marks: DataFrame, kinds, root: str, store,
                 ingest_only: bool = False) -> BuildResult:
    """Build every accepted request of ``kinds`` into ``root``; ``store(df, name)`` persists steps.

    With ``ingest_only`` the run stops after mip 0 and its progress records.
    """
    # Violations are stored as their own table first; requests with a blocking one are not built.
    asked = jobs.filter(F.col("kind").isin(*kinds))
    violations = store(R.validate_requests(asked, files), "violations")
    accepted = asked.join(violations.filter("blocking").select("layer_id").distinct(), "layer_id", "left_anti").select("layer_id")
    # Every step asks for the files and extents of all requests alike, so these are listed and measured once.
    scales = store(layer_scales(asked, files, accepted), "scales")
    s0 = scales.filter(F.col("mip") == 0)

    # Planes are staged as read, before mirroring and regridding, so a resumed run starts from them.
    planes = store(mip0_planes(asked, files, scales), "mip0_planes")
    chunks0 = store(mip0_chunks(orient_planes(planes, scales), scales), "mip0")

    # The folder is new, so every chunk is written; marks of earlier runs only tell which planes are news.
    depths = P.request_depths(asked, files).join(s0.select("layer_id"), "layer_id", "left_semi")
    marked = store(P.counted_marks(marks, depths).select("layer_id", "axis", "idx"), "marked")
    axes = s0.select("layer_id", F.when(F.col("chunk_y") == 1, "y").otherwise("z").alias("axis"))
    pending = store(
        stored_planes(chunks0.join(axes, "layer_id"), planes).join(marked, ["layer_id", "axis", "idx"], "left_anti"), "pending"
    )
    receipts0 = store(S.write_chunks(chunks0, s0, root), "receipts_mip0")
    new_progress = progress_updates(pending, receipts0, asked, files)
    earlier = marked.withColumn("source_path", F.lit(None).cast("string"))
    progress = store(earlier.unionByName(new_progress), "progress")

    stats = [ch.chunk_stats(chunks0)] if ingest_only else store_levels(chunks0, scales, root, store)
    extra: dict[str, DataFrame] = {"violations": violations}
    info_extra = None
    if "atlas_mesh" in kinds and not ingest_only:
        meshes, info_extra = _meshes(chunks0, scales, root, store)
        extra.update(meshes)
    # Metadata is published last, after every chunk of the layer is stored.
    S.write_documents(info_documents(scales, info_extra), root).count()
    return BuildResult(ch.summary(reduce(DataFrame.unionByName, stats)), progress, scales, extra)


def _meshes(chunks0: DataFrame, scales: DataFrame, root: str, store):
    s0 = scales.filter((F.col("mip") == 0) & (F.col("kind") == "atlas_mesh"))
    mesh_chunks = chunks0.join(s0.select("layer_id"), "layer_id", "left_semi")
    faces = store(M.segment_faces(mesh_chunks, s0), "faces")
    store(M.write_fragments(mesh_chunks, s0, root), "fragments")
    manifests = M.mesh_manifests(faces)
    M.write_manifests(manifests, s0, root).count()
    counts = L.label_census(mesh_chunks).select("layer_id", "label", "n_voxels")
    per_label = faces.groupBy("layer_id", "label").agg(F.sum("n_faces").alias("n_faces"), F.sum("area_nm2").alias("area_nm2"))
    summary = counts.filter(F.col("label") > 0).join(per_label, ["layer_id", "label"], "left").select(
        "layer_id", "label", F.col("n_voxels").cast("bigint"),
        F.coalesce("n_faces", F.lit(0)).cast("bigint").alias("n_faces"),
        F.coalesce("area_nm2", F.lit(0.0)).alias("area_nm2"),
        F.concat(F.col("label").cast("string"), F.lit(":0")).alias("manifest_key"),
    )
    info_extra = s0.select("layer_id", F.lit("Allen").alias("atlas_type"), F.lit("mesh").alias("mesh"))
    return {"mesh": summary}, info_extra

