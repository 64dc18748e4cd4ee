"""The chunked layer store: metadata documents, chunk files, and writers for both.

A layer is a folder holding an ``info`` JSON document and one sub-folder per
scale (named by its resolution key) of chunk files named
``x0-x1_y0-y1_z0-z1`` (half-open, clipped at the extent). Chunk bytes are uint16
little-endian, x fastest, optionally gzip-compressed.

Writers run inside tasks: each file is written under a temporary name and
renamed into place, so a retried task rewrites the same files and a reader
never sees half a file.
"""

from __future__ import annotations

import gzip
import uuid
import zlib

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch
from voxelframe.sources.decode import with_source_identity

SCALE_SCHEMA = (
    "struct<type:string, data_type:string, num_channels:int, "
    "scales:array<struct<key:string, encoding:string, resolution:array<bigint>, voxel_offset:array<int>, "
    "chunk_sizes:array<array<int>>, size:array<int>>>>"
)

_BOX = r"^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$"


def _strip_file_scheme(col):
    return F.regexp_replace(col, r"^file://", "")


def winning_docs(docs: DataFrame) -> DataFrame:
    """One parsable document per layer path: the latest, ties to the larger text. layer_path, info, modified_at."""
    parsed = docs.select(
        _strip_file_scheme(F.col("layer_path")).alias("layer_path"), "info", "modified_at"
    ).filter(F.expr("try_parse_json(info)").isNotNull())
    return parsed.groupBy("layer_path").agg(
        F.max_by(F.struct("info", "modified_at"), F.struct("modified_at", "info")).alias("w")
    ).select("layer_path", "w.info", "w.modified_at")


def unparsable_docs(docs: DataFrame) -> DataFrame:
    """Documents that are not valid JSON: layer_path, modified_at."""
    return docs.filter(F.expr("try_parse_json(info)").isNull()).select(
        _strip_file_scheme(F.col("layer_path")).alias("layer_path"), "modified_at"
    )


def read_layer_docs(docs: DataFrame) -> DataFrame:
    """One row per (layer_path, mip) of the winning documents, with type, sizes, resolution, first chunk size."""
    win = winning_docs(docs).withColumn("doc", F.from_json("info", SCALE_SCHEMA))
    return win.select("layer_path", "doc", F.posexplode("doc.scales").alias("mip", "s")).select(
        "layer_path",
        F.col("mip").cast("int").alias("mip"),
        F.col("doc.type").alias("layer_type"),
        F.col("doc.data_type").alias("data_type"),
        F.col("doc.num_channels").alias("num_channels"),
        F.col("s.key").alias("scale_key"),
        F.col("s.encoding").alias("encoding"),
        *[F.col("s.size")[i].cast("int").alias(f"size_{a}") for i, a in enumerate("xyz")],
        *[F.col("s.resolution")[i].cast("bigint").alias(f"res_{a}") for i, a in enumerate("xyz")],
        *[F.col("s.chunk_sizes")[0][i].cast("int").alias(f"chunk_{a}") for i, a in enumerate("xyz")],
    )


def chunk_listing(chunk_files: DataFrame, scales: DataFrame) -> DataFrame:
    """Chunk files matched to a scale of a winning document, on metadata only.

    Columns: path, layer_path, mip, name, box columns x0..z1 (null when the name is not a box),
    on_grid, n_rows, n_contents, _src, modification_time, plus the scale's sizes and chunk sizes.
    """
    meta = with_source_identity(chunk_files).select(
        "path", "modification_time", "_src", F.xxhash64("content").alias("_h")
    )
    per_path = meta.groupBy("path").agg(
        F.min("_src").alias("_src"),
        F.max("modification_time").alias("modification_time"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("_h").alias("n_contents"),
    )
    return match_chunk_paths(per_path, scales)


def match_chunk_paths(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """Rows with a chunk ``path`` matched to their document's scale by folder and scale key.

    Adds name, scale_key, layer_path, mip, the scale's sizes and chunk sizes, the box columns
    x0..z1 (null when the name is not a box) and on_grid: the box is one of the scale's grid boxes.
    """
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    named = rows.select(
        "*",
        F.substring_index("path", "/", -1).alias("name"),
        F.substring_index(folder, "/", -1).alias("scale_key"),
        F.regexp_extract(folder, r"^(.*)/[^/]*$", 1).alias("layer_path"),
    )
    matched = named.join(
        scales.select("layer_path", "scale_key", "mip", "size_x", "size_y", "size_z", "chunk_x", "chunk_y", "chunk_z"),
        ["layer_path", "scale_key"],
    )
    boxes = {}
    for i, c in enumerate(["x0", "x1", "y0", "y1", "z0", "z1"]):
        boxes[c] = F.when(F.col("name").rlike(_BOX), F.regexp_extract("name", _BOX, i + 1).try_cast("int"))
    matched = matched.withColumns(boxes)
    on_grid = F.lit(True)
    for a in "xyz":
        lo, hi, size, step = F.col(f"{a}0"), F.col(f"{a}1"), F.col(f"size_{a}"), F.col(f"chunk_{a}")
        on_grid = on_grid & (lo % step == 0) & (lo < size) & (hi == F.least(lo + step, size))
    return matched.withColumn("on_grid", F.coalesce(on_grid, F.lit(False)))


_READ_SCHEMA = T.StructType(
    ch.CHUNK_FIELDS
    + [T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())]
)


def _decompress(content: bytes) -> tuple[bytes | None, str | None]:
    if content[:2] == b"\x1f\x8b":
        try:
            return gzip.decompress(content), None
        except (OSError, EOFError, zlib.error):
            return None, "bad_gzip"
    return content, None


@vol.few_at_once
def _read_rows(batches):
    cols = _READ_SCHEMA.fieldNames()
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if pd.isna(r.x0):
                out.append((r.layer_path, r.mip, None, None, None, None, None, None, None, r.path, "bad_name"))
                continue
            x0, y0, z0 = int(r.x0), int(r.y0), int(r.z0)
            nx, ny, nz = int(r.x1) - x0, int(r.y1) - y0, int(r.z1) - z0
            raw, reason = _decompress(bytes(r.content))
            if reason is None and (nx <= 0 or ny <= 0 or nz <= 0 or len(raw) != 2 * nx * ny * nz):
                reason = "bad_length"
            if reason is None and (r.x1 > r.size_x or r.y1 > r.size_y or r.z1 > r.size_z):
                reason = "outside"
            out.append((r.layer_path, r.mip, x0, y0, z0, nx, ny, nz, raw if reason is None else None, r.path, reason))
        yield pd.DataFrame(out, columns=cols)


def _with_contents(listing: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Listed chunks with their file's bytes, as ``_read_rows`` takes them."""
    content = with_source_identity(chunk_files).select(
        F.col("path").alias("_cpath"), F.col("_src").alias("_csrc"), "content"
    )
    joined = listing.join(
        content, (F.col("path") == F.col("_cpath")) & F.col("_src").eqNullSafe(F.col("_csrc"))
    ).drop("_cpath", "_csrc")
    return joined.select(
        "layer_path", "mip", "path", "x0", "x1", "y0", "y1", "z0", "z1", "size_x", "size_y", "size_z", "content"
    )


def read_chunk_contents(listing: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Decompress and check every listed chunk (one table row per path).

    Columns: chunk columns with layer_id = layer_path, path, reason (null when readable).
    """
    return _with_contents(listing, chunk_files).mapInPandas(_read_rows, _READ_SCHEMA)


def _trusted_listing(docs: DataFrame, chunk_files: DataFrame, mip: int, layers: DataFrame | None = None) -> DataFrame:
    """Chunk files of one mip, without paths listed with different contents; with ``layers`` (layer_path) theirs only."""
    scales = read_layer_docs(docs).filter(F.col("mip") == mip)
    if layers is not None:
        scales = scales.join(layers, "layer_path", "left_semi")
    return chunk_listing(chunk_files, scales).filter(F.col("n_contents") == 1)


def stored_chunks(docs: DataFrame, chunk_files: DataFrame, mip: int = 0) -> DataFrame:
    """Readable chunks of one mip of every winning document, as chunk rows (layer_id = layer_path).

    A path listed with different contents is not trusted and is left out.
    """
    read = read_chunk_contents(_trusted_listing(docs, chunk_files, mip), chunk_files)
    return read.filter(F.col("reason").isNull()).select(*ch.CHUNK_COLS)


def _measure_rows(task):
    def run(batches):
        # Only the rows at hand are copied out of a batch of files, and each chunk is dropped once measured.
        files = (batch.slice(k, 1).to_pandas() for batch in batches for k in range(batch.num_rows))
        chunks = (read[read.reason.isnull()] for read in _read_rows(files))
        for out in task(chunks):
            yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    return run


def measure_stored_chunks(docs: DataFrame, chunk_files: DataFrame, layers: DataFrame, task, schema: T.StructType) -> DataFrame:
    """What a task function over chunk rows makes of the mip-0 ``stored_chunks`` of some layers (layer_path).

    Files are unpacked and measured in one task, so voxels never travel between processes.
    """
    listing = _trusted_listing(docs, chunk_files, 0, layers)
    return _with_contents(listing, chunk_files).mapInArrow(_measure_rows(task), schema)


def read_stored_chunks(docs: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Statistics of every readable mip-0 chunk: layer_path, mip, chunk_name, n_voxels, sum_v, checksum."""
    return ch.summary(ch.chunk_stats(stored_chunks(docs, chunk_files)), "layer_path")


def chunk_integrity_report(docs: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Chunk files that cannot be used, with the first failing reason: path, reason.

    Order: bad_name (not a box of the expected grid), bad_gzip, bad_length, duplicate (one path,
    different contents).
    """
    scales = read_layer_docs(docs)
    listing = chunk_listing(chunk_files, scales)
    named_ok = listing.filter("on_grid")
    read = read_chunk_contents(named_ok, chunk_files).filter(F.col("reason").isin("bad_gzip", "bad_length"))
    # Every distinct content of a duplicated path is checked, so a bad copy is found whichever row is first.
    dup_paths = named_ok.filter(F.col("n_rows") > 1).select("path", "layer_path", "mip", "x0", "x1", "y0", "y1", "z0", "z1",
                                                           "size_x", "size_y", "size_z")
    all_rows = with_source_identity(chunk_files).select("path", "_src").join(dup_paths, "path")
    dup_read = read_chunk_contents(all_rows, chunk_files).filter(F.col("reason").isin("bad_gzip", "bad_length"))
    bad = (
        listing.filter(~F.col("on_grid")).select("path", F.lit("bad_name").alias("reason"))
        .unionByName(read.select("path", "reason"))
        .unionByName(dup_read.select("path", "reason"))
        .unionByName(named_ok.filter(F.col("n_contents") > 1).select("path", F.lit("duplicate").alias("reason")))
    )
    rank = F.when(F.col("reason") == "bad_name", 0).when(F.col("reason") == "bad_gzip", 1).when(
        F.col("reason") == "bad_length", 2).otherwise(3)
    return bad.groupBy("path").agg(F.min_by("reason", rank).alias("reason"))


def expected_grid(scales: DataFrame) -> DataFrame:
    """Every box of each scale's chunk grid, clipped at the extent: layer_path, mip, x0, y0, z0, chunk_name.

    The grid is generated one axis at a time with a repartition in between, so a large layer's
    boxes are spread over tasks instead of being generated by one.
    """
    s = scales.filter(
        (F.col("size_x") > 0) & (F.col("size_y") > 0) & (F.col("size_z") > 0)
        & (F.col("chunk_x") > 0) & (F.col("chunk_y") > 0) & (F.col("chunk_z") > 0)
    )
    def steps(a):
        return F.sequence(F.lit(0), F.col(f"size_{a}") - 1, F.col(f"chunk_{a}"))
    gx = s.select("*", F.explode(steps("x")).alias("x0")).repartition("layer_path", "mip", "x0")
    gxy = gx.select("*", F.explode(steps("y")).alias("y0"))
    g = gxy.select("*", F.explode(steps("z")).alias("z0"))
    return g.select(
        "layer_path", "mip", "x0", "y0", "z0",
        F.format_string(
            "%d-%d_%d-%d_%d-%d",
            F.col("x0"), F.least(F.col("x0") + F.col("chunk_x"), F.col("size_x")),
            F.col("y0"), F.least(F.col("y0") + F.col("chunk_y"), F.col("size_y")),
            F.col("z0"), F.least(F.col("z0") + F.col("chunk_z"), F.col("size_z")),
        ).alias("chunk_name"),
    )


def missing_chunk_report(docs: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Boxes a winning document promises with no chunk file: layer_path, mip, chunk_name."""
    scales = read_layer_docs(docs)
    present = chunk_listing(chunk_files, scales).select("layer_path", "mip", F.col("name").alias("chunk_name"))
    return expected_grid(scales).join(present, ["layer_path", "mip", "chunk_name"], "left_anti").select(
        "layer_path", "mip", "chunk_name"
    )


def complete_layers(docs: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """mip-0 scales whose every expected box is a readable chunk and no chunk file is unreadable.

    A file whose name is no box is not a chunk and doesn't count against its layer.
    """
    scales = read_layer_docs(docs).filter(F.col("mip") == 0)
    listing = chunk_listing(chunk_files, scales).filter(F.col("x0").isNotNull())
    read = read_chunk_contents(listing.filter(F.col("n_contents") == 1), chunk_files)
    good = read.filter(F.col("reason").isNull()).select(
        F.col("layer_id").alias("layer_path"), "mip", ch.chunk_name_col().alias("chunk_name")
    )
    bad_layers = (
        read.filter(F.col("reason").isNotNull()).select(F.col("layer_id").alias("layer_path"))
        .unionByName(listing.filter(F.col("n_contents") > 1).select("layer_path"))
    )
    gaps = expected_grid(scales).join(good, ["layer_path", "mip", "chunk_name"], "left_anti").select("layer_path")
    return scales.join(bad_layers.unionByName(gaps).distinct(), "layer_path", "left_anti")


def complete_mip0(docs: DataFrame, chunk_files: DataFrame, layer_type: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Chunks and scale rows of complete stored layers (optionally of one type), keyed layer_id = layer_path."""
    scales = complete_layers(docs, chunk_files)
    if layer_type is not None:
        scales = scales.filter(F.col("layer_type") == layer_type)
    chunks = stored_chunks(docs, chunk_files).join(
        scales.select(F.col("layer_path").alias("layer_id")), "layer_id", "left_semi"
    )
    return chunks, scales.withColumnRenamed("layer_path", "layer_id")


def stored_layer_inventory(docs: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Promise versus holding of every stored layer's mip 0."""
    scales = read_layer_docs(docs).filter(F.col("mip") == 0)
    expected = expected_grid(scales).groupBy("layer_path").agg(F.count(F.lit(1)).alias("n_expected"))
    stats = ch.chunk_stats(stored_chunks(docs, chunk_files)).groupBy(F.col("layer_id").alias("layer_path")).agg(
        F.countDistinct("chunk_name").alias("n_present"),
        F.sum("n_voxels").alias("n_voxels"),
        F.min("min_v").alias("min_v"),
        F.max("max_v").alias("max_v"),
    )
    return (
        scales.join(expected, "layer_path", "left")
        .join(stats, "layer_path", "left")
        .select(
            "layer_path", "layer_type", "size_x", "size_y", "size_z",
            F.coalesce("n_expected", F.lit(0)).cast("bigint").alias("n_expected"),
            F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"),
            F.coalesce("n_voxels", F.lit(0)).cast("bigint").alias("n_voxels"),
            "min_v", "max_v",
        )
        .withColumn("complete", F.col("n_present") == F.col("n_expected"))
    )


# ---------------------------------------------------------------------------
# Writers
# ---------------------------------------------------------------------------

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("layer_id", T.StringType()),
        T.StructField("mip", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)


def storage_summary(docs: DataFrame, chunk_files: DataFrame) -> DataFrame:
    """Bytes each level of each stored layer takes: per (layer_path, mip) of the winning documents,
    n_chunks (grid chunks present), stored_bytes, raw_bytes (2 bytes per voxel of their boxes),
    n_compressed (gzip chunks) and ratio = stored_bytes / raw_bytes.

    Only the byte length and the first two bytes of each file leave the scan, so the file bytes
    themselves are never shuffled. A chunk listed more than once counts once.
    """
    meta = chunk_files.select(
        "path", F.length("content").alias("n_bytes"), (F.hex(F.substring("content", 1, 2)) == "1F8B").alias("gz")
    )
    per_path = meta.groupBy("path").agg(F.max("n_bytes").alias("n_bytes"), F.max("gz").alias("gz"))
    scales = read_layer_docs(docs)
    grid = match_chunk_paths(per_path, scales).filter(F.col("on_grid"))
    raw = (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0")) * (F.col("z1") - F.col("z0")) * F.lit(2)
    per_level = grid.groupBy("layer_path", "mip").agg(
        F.count(F.lit(1)).alias("n_chunks"), F.sum("n_bytes").alias("stored_bytes"),
        F.sum(raw.cast("bigint")).alias("raw_bytes"), F.sum(F.col("gz").cast("int")).alias("n_compressed"),
    )
    out = scales.select("layer_path", "mip").join(per_level, ["layer_path", "mip"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "layer_path", "mip",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("n_chunks", "stored_bytes", "raw_bytes", "n_compressed")],
        F.when(F.col("raw_bytes") > 0, F.col("stored_bytes") / F.col("raw_bytes")).alias("ratio"),
    )


def _write_atomic(path: str, payload: bytes) -> None:
    """Write a whole file at a path or address (such as hdfs://...) and only then give it its name."""
    system, path = fs.FileSystem.from_uri(path)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    with system.open_output_stream(tmp, compression=None) as out:
        out.write(payload)
    system.move(tmp, path)


def _chunk_writer(root: str, compress: bool):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                name = f"{r.scale_key}/{vol.chunk_name(r.x0, r.x0 + r.nx, r.y0, r.y0 + r.ny, r.z0, r.z0 + r.nz)}"
                payload = bytes(r.data)
                stored = gzip.compress(payload, compresslevel=6, mtime=0) if compress else payload
                _write_atomic(f"{root}{r.layer_path}/{name}", stored)
                out.append((r.layer_id, r.mip, name, len(payload)))
            yield pd.DataFrame(out, columns=RECEIPT_SCHEMA.fieldNames())

    return run


def write_chunks(chunks: DataFrame, layers: DataFrame, root: str, compress: bool = False) -> DataFrame:
    """Lazily write chunk files; the returned receipts (layer_id, mip, name, n_bytes) trigger the writes.

    ``layers`` maps layer_id and mip to layer_path and scale_key. Files go to
    ``root + layer_path + '/' + scale_key + '/' + chunk_name``; n_bytes counts raw voxel bytes.
    """
    joined = chunks.select(*ch.CHUNK_COLS).join(layers.select("layer_id", "mip", "layer_path", "scale_key"), ["layer_id", "mip"])
    return joined.mapInPandas(_chunk_writer(root, compress), RECEIPT_SCHEMA)


def _doc_writer(root: str):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                _write_atomic(f"{root}{r.layer_path}/{r.name}", r.doc.encode("utf-8"))
                out.append((r.layer_id, 0, r.name, len(r.doc)))
            yield pd.DataFrame(out, columns=RECEIPT_SCHEMA.fieldNames())

    return run


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Lazily write JSON documents (layer_id, layer_path, name, doc) under their layers; returns receipts."""
    return docs.select("layer_id", "layer_path", "name", "doc").mapInPandas(_doc_writer(root), RECEIPT_SCHEMA)



# Reference SQL (DuckDB, over the tables as views): one row per (layer_path, mip) of each winning
# parsable document, the latest per path, ties to the larger text.
READ_LAYER_DOCS_SQL = """
WITH d AS (
    SELECT regexp_replace(layer_path, '^file://', '') AS layer_path, info, modified_at
    FROM layer_docs
    WHERE json_valid(info)
),
w AS (
    SELECT layer_path, info
    FROM (SELECT *, row_number() OVER (PARTITION BY layer_path ORDER BY modified_at DESC, info DESC) AS rk FROM d)
    WHERE rk = 1
),
s AS (
    SELECT layer_path, info, unnest(range(CAST(json_array_length(info, '$.scales') AS BIGINT))) AS i FROM w
),
e AS (
    SELECT layer_path, info, i, json_extract(info, '$.scales[' || i || ']') AS sc FROM s
)
SELECT layer_path, CAST(i AS INTEGER) AS mip,
    json_extract_string(info, '$.type') AS layer_type,
    json_extract_string(info, '$.data_type') AS data_type,
    CAST(json_extract(info, '$.num_channels') AS INTEGER) AS num_channels,
    json_extract_string(sc, '$.key') AS scale_key,
    json_extract_string(sc, '$.encoding') AS encoding,
    CAST(json_extract(sc, '$.size[0]') AS INTEGER) AS size_x,
    CAST(json_extract(sc, '$.size[1]') AS INTEGER) AS size_y,
    CAST(json_extract(sc, '$.size[2]') AS INTEGER) AS size_z,
    CAST(json_extract(sc, '$.resolution[0]') AS BIGINT) AS res_x,
    CAST(json_extract(sc, '$.resolution[1]') AS BIGINT) AS res_y,
    CAST(json_extract(sc, '$.resolution[2]') AS BIGINT) AS res_z,
    CAST(json_extract(sc, '$.chunk_sizes[0][0]') AS INTEGER) AS chunk_x,
    CAST(json_extract(sc, '$.chunk_sizes[0][1]') AS INTEGER) AS chunk_y,
    CAST(json_extract(sc, '$.chunk_sizes[0][2]') AS INTEGER) AS chunk_z
FROM e
"""

# Reference SQL: every box of each winning document's grid with no chunk file at
# layer_path/scale_key/chunk_name.
MISSING_CHUNKS_SQL = """
WITH docs AS (""" + READ_LAYER_DOCS_SQL + """),
valid AS (
    SELECT * FROM docs
    WHERE size_x > 0 AND size_y > 0 AND size_z > 0 AND chunk_x > 0 AND chunk_y > 0 AND chunk_z > 0
),
gx AS (SELECT *, unnest(generate_series(0, size_x - 1, chunk_x)) AS x0 FROM valid),
gy AS (SELECT *, unnest(generate_series(0, size_y - 1, chunk_y)) AS y0 FROM gx),
g AS (SELECT *, unnest(generate_series(0, size_z - 1, chunk_z)) AS z0 FROM gy),
boxes AS (
    SELECT layer_path, mip, scale_key,
        x0 || '-' || least(x0 + chunk_x, size_x) || '_' || y0 || '-' || least(y0 + chunk_y, size_y) || '_'
            || z0 || '-' || least(z0 + chunk_z, size_z) AS chunk_name
    FROM g
),
present AS (
    SELECT DISTINCT path FROM chunk_files
)
SELECT b.layer_path, b.mip, b.chunk_name
FROM boxes b
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.path = b.layer_path || '/' || b.scale_key || '/' || b.chunk_name)
"""

# Reference SQL: bytes stored per level of each winning document, against raw voxel bytes.
STORAGE_SUMMARY_SQL = """
WITH docs AS (""" + READ_LAYER_DOCS_SQL + """),
c AS (
    SELECT path, max(octet_length(content)) AS n_bytes, bool_or(starts_with(hex(content), '1F8B')) AS gz,
        regexp_extract(path, '^(.*)/([^/]*)/([^/]*)$', ['layer_path', 'scale_key', 'name']) AS p
    FROM chunk_files
    GROUP BY path
),
b AS (
    SELECT c.n_bytes, c.gz, d.layer_path, d.mip, d.size_x, d.size_y, d.size_z, d.chunk_x, d.chunk_y, d.chunk_z,
        TRY_CAST(regexp_extract(c.p.name, '^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS x0,
        TRY_CAST(regexp_extract(c.p.name, '^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS x1,
        TRY_CAST(regexp_extract(c.p.name, '^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$', 3) AS BIGINT) AS y0,
        TRY_CAST(regexp_extract(c.p.name, '^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$', 4) AS BIGINT) AS y1,
        TRY_CAST(regexp_extract(c.p.name, '^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$', 5) AS BIGINT) AS z0,
        TRY_CAST(regexp_extract(c.p.name, '^([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)_([0-9]+)-([0-9]+)$', 6) AS BIGINT) AS z1
    FROM c JOIN docs d ON d.layer_path = c.p.layer_path AND d.scale_key = c.p.scale_key
),
g AS (
    SELECT * FROM b
    WHERE x0 % chunk_x = 0 AND x0 < size_x AND x1 = least(x0 + chunk_x, size_x)
      AND y0 % chunk_y = 0 AND y0 < size_y AND y1 = least(y0 + chunk_y, size_y)
      AND z0 % chunk_z = 0 AND z0 < size_z AND z1 = least(z0 + chunk_z, size_z)
),
lv AS (
    SELECT layer_path, mip, count(*) AS n_chunks, sum(n_bytes) AS stored_bytes,
        sum((x1 - x0) * (y1 - y0) * (z1 - z0) * 2) AS raw_bytes, sum(CAST(gz AS INTEGER)) AS n_compressed
    FROM g GROUP BY layer_path, mip
)
SELECT d.layer_path, d.mip,
    CAST(coalesce(lv.n_chunks, 0) AS BIGINT) AS n_chunks, CAST(coalesce(lv.stored_bytes, 0) AS BIGINT) AS stored_bytes,
    CAST(coalesce(lv.raw_bytes, 0) AS BIGINT) AS raw_bytes, CAST(coalesce(lv.n_compressed, 0) AS BIGINT) AS n_compressed,
    CASE WHEN lv.raw_bytes > 0 THEN lv.stored_bytes / lv.raw_bytes END AS ratio
FROM docs d LEFT JOIN lv ON lv.layer_path = d.layer_path AND lv.mip = d.mip
"""
