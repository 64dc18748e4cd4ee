"""Which files make up each request's slice stack, and in what order.

All of this works on file metadata only (path, length, modification time);
the content column is never read here, so parquet column pruning keeps these
steps cheap however large the files are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.functions.constants import STACK_KINDS
from voxelframe.operators.ranking import rank_within
from voxelframe.sources.decode import with_source_identity


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_slice_name(name: Column) -> Column:
    """The shell glob '*tif': ends with 'tif' (case-sensitive) and is not hidden."""
    return name.endswith("tif") & ~name.startswith(".")


def file_listing(files: DataFrame) -> DataFrame:
    """Distinct listed files with their folder and name; repeated identical rows count once.

    ``_src`` names the one table row per path whose bytes are decoded later.
    """
    return (
        with_source_identity(files)
        .select("path", "length", "modification_time", "_src")
        .groupBy("path")
        .agg(
            F.max("length").alias("length"),
            F.max("modification_time").alias("modification_time"),
            F.min("_src").alias("_src"),
        )
        .withColumn("folder", parent_dir(F.col("path")))
        .withColumn("name", file_name(F.col("path")))
    )


def _ancestors(path: Column) -> Column:
    """Every proper ancestor folder of a path: '/a/b/c' gives ['/a', '/a/b']."""
    parts = F.split(path, "/")
    n = F.size(parts)
    # sequence(2, 1) would count down, so paths with fewer than three parts get an empty list.
    return F.when(n >= 3, F.transform(F.sequence(F.lit(2), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))).otherwise(
        F.array().cast("array<string>")
    )


def find_leaf_stack(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """For nested (corrected) requests, the smallest folder under source_dir with no subfolder.

    Returns layer_id, stack_dir, n_files (slice files directly in it).
    """
    reqs = jobs.filter(F.col("kind") == "corrected").select("layer_id", "source_dir")
    listing = file_listing(files)
    # Each file is matched to a request through its ancestor folders (an equi-join, not a prefix scan).
    under = (
        listing.select("path", "folder", "name", F.explode(_ancestors(F.col("path"))).alias("anc"))
        .join(reqs, F.col("anc") == F.col("source_dir"))
        .select("layer_id", "source_dir", "path", "folder", "name")
    )
    folders = under.select("layer_id", "source_dir", "folder").distinct()
    # A folder that is a proper ancestor (within the request's tree) of another folder is not a leaf.
    parents_of_others = (
        folders.select("layer_id", "source_dir", F.explode(_ancestors(F.col("folder"))).alias("anc"))
        .filter((F.col("anc") == F.col("source_dir")) | F.col("anc").startswith(F.concat(F.col("source_dir"), F.lit("/"))))
        .select("layer_id", F.col("anc").alias("folder"))
        .distinct()
    )
    leaves = folders.join(parents_of_others, ["layer_id", "folder"], "left_anti")
    best = leaves.groupBy("layer_id").agg(F.min("folder").alias("stack_dir"))
    counts = (
        under.filter(is_slice_name(F.col("name")))
        .join(best.withColumnRenamed("stack_dir", "folder"), ["layer_id", "folder"])
        .groupBy("layer_id")
        .agg(F.countDistinct("path").alias("n_files"))
    )
    return best.join(counts, "layer_id", "left").select(
        "layer_id", "stack_dir", F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files")
    )


def stack_folders(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """(layer_id, kind, folder) for every stack request; nested requests use their leaf folder."""
    reqs = jobs.filter(F.col("kind").isin(*STACK_KINDS))
    leaf = find_leaf_stack(jobs, files).select("layer_id", "stack_dir")
    return (
        reqs.join(leaf, "layer_id", "left")
        .select(
            "layer_id",
            "kind",
            F.when(F.col("kind") == "corrected", F.col("stack_dir")).otherwise(F.col("source_dir")).alias("folder"),
        )
        .filter(F.col("folder").isNotNull())
    )


def list_stack_files(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Files a '*tif' glob finds in each stack request's folder: layer_id, path, length, empty."""
    folders = stack_folders(jobs, files)
    listing = file_listing(files).filter(is_slice_name(F.col("name")))
    return listing.join(folders, "folder").select(
        "layer_id",
        "path",
        F.col("length").cast("bigint").alias("length"),
        (F.col("length") == 0).alias("empty"),
        "modification_time",
        "_src",
    )


def _like_escape(col: Column) -> Column:
    return F.regexp_replace(col, r"([\\%_])", r"\\$1")


def sheet_channel_patterns(jobs: DataFrame) -> DataFrame:
    """LIKE pattern per raw request; '_' and '%' in its parameters are matched literally."""
    return jobs.filter(F.col("kind") == "raw").select(
        "layer_id",
        F.concat(
            F.lit("%RawDataStack%"),
            _like_escape(F.col("sheet_code")),
            F.lit("%Filter000"),
            F.col("channel_index").cast("string"),
            F.lit("%tif"),
        ).alias("pattern"),
    )


def select_sheet_channel(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Raw requests keep '*RawDataStack*{sheet}*Filter000{channel}*tif' files only: layer_id, path."""
    return (
        list_stack_files(jobs, files)
        .join(sheet_channel_patterns(jobs), "layer_id")
        .filter(F.expr("substring_index(path, '/', -1) like pattern"))
        .select("layer_id", "path")
    )


def stack_files(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Files that supply planes: the listing, narrowed to the sheet and channel for raw requests."""
    return (
        list_stack_files(jobs, files)
        .join(jobs.select("layer_id", "kind"), "layer_id")
        .join(sheet_channel_patterns(jobs), "layer_id", "left")
        .filter((F.col("kind") != "raw") | F.expr("coalesce(substring_index(path, '/', -1) like pattern, false)"))
        .drop("pattern", "kind")
    )


def index_slices(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Plane index z of each slice file: its 0-based rank in byte order of path. Columns layer_id, z, path."""
    return indexed_stack_files(jobs, files).select("layer_id", "z", "path")


def indexed_stack_files(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """index_slices with the listing's metadata: layer_id, z, path, length, modification_time, _src."""
    ranked = rank_within(stack_files(jobs, files), "layer_id", "path", "z")
    return ranked.select("layer_id", "z", "path", "length", "modification_time", "_src")


# Reference SQL (DuckDB, over the tables as views) for the listing jobs. They share the folder
# of each stack request: source_dir, or for nested (corrected) requests the smallest folder under
# it that has no subfolder.
STACK_FOLDERS_CTE = r"""
fl AS (
    SELECT path, max(length) AS length, max(modification_time) AS modification_time,
        regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
    FROM source_files
    GROUP BY path
),
cf AS (
    SELECT DISTINCT j.layer_id, fl.folder
    FROM stack_jobs j JOIN fl ON starts_with(fl.path, j.source_dir || '/')
    WHERE j.kind = 'corrected'
),
leaf AS (
    SELECT a.layer_id, min(a.folder) AS folder
    FROM cf a
    WHERE NOT EXISTS (SELECT 1 FROM cf b WHERE b.layer_id = a.layer_id AND starts_with(b.folder, a.folder || '/'))
    GROUP BY a.layer_id
),
dirs AS (
    SELECT layer_id, kind, sheet_code, channel_index, source_dir AS folder
    FROM stack_jobs WHERE kind IN ('raw', 'stitched', 'blended', 'labels_fixed', 'labels_adaptive')
    UNION ALL
    SELECT j.layer_id, j.kind, j.sheet_code, j.channel_index, l.folder FROM stack_jobs j JOIN leaf l USING (layer_id)
),
listed AS (
    SELECT d.layer_id, d.kind, fl.path, fl.length, fl.modification_time,
        coalesce(fl.name LIKE '%RawDataStack%'
            || replace(replace(replace(d.sheet_code, '\', '\\'), '%', '\%'), '_', '\_')
            || '%Filter000' || CAST(d.channel_index AS VARCHAR) || '%tif' ESCAPE '\', false) AS sheet_channel
    FROM dirs d JOIN fl ON fl.folder = d.folder
    WHERE suffix(fl.name, 'tif') AND NOT starts_with(fl.name, '.')
)
"""

# Files a '*tif' glob finds in each stack request's folder.
LIST_STACK_FILES_SQL = "WITH" + STACK_FOLDERS_CTE + """
SELECT layer_id, path, CAST(length AS BIGINT) AS length, length = 0 AS empty FROM listed
"""

# Raw requests' files of the requested light sheet and channel.
SHEET_CHANNEL_SQL = "WITH" + STACK_FOLDERS_CTE + """
SELECT layer_id, path FROM listed WHERE kind = 'raw' AND sheet_channel
"""

# Leaf folder of nested requests and the slice files directly in it.
LEAF_STACK_SQL = "WITH" + STACK_FOLDERS_CTE + """
SELECT l.layer_id, l.folder AS stack_dir,
    CAST(count(DISTINCT CASE WHEN suffix(fl.name, 'tif') AND NOT starts_with(fl.name, '.') THEN fl.path END) AS BIGINT)
        AS n_files
FROM leaf l LEFT JOIN fl ON fl.folder = l.folder
GROUP BY l.layer_id, l.folder
"""

# Plane index of every slice file: 0-based rank of its path in byte order within the request;
# raw requests keep their sheet and channel only.
INDEX_SLICES_SQL = "WITH" + STACK_FOLDERS_CTE + """
SELECT layer_id, CAST(row_number() OVER (PARTITION BY layer_id ORDER BY path) - 1 AS INTEGER) AS z, path
FROM listed
WHERE kind <> 'raw' OR sheet_channel
"""
