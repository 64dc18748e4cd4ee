"""Decode slice files and 3-D volume files into planes of uint16 voxels.

Decoding runs inside Spark tasks (``mapInPandas``) with the small numpy TIFF
reader; Spark's driver never sees file bytes. A plane row is the packed chunk
form: ``data`` holds uint16 little-endian samples, x fastest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from voxelframe.functions import tiff
from voxelframe.functions import volume as vol


PLANE_SCHEMA = T.StructType(
    [
        T.StructField("layer_id", T.StringType()),
        T.StructField("z", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("nx", T.IntegerType()),
        T.StructField("ny", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("n_changed", T.LongType()),
        T.StructField("n_wrapped", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
        T.StructField("sum_v", T.LongType()),
        T.StructField("checksum", T.LongType()),
        T.StructField("max_v", T.IntegerType()),
        T.StructField("n_saturated", T.LongType()),
    ]
)

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("_src", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("n_pages", T.IntegerType()),
        T.StructField("sample_type", T.StringType()),
    ]
)


def with_source_identity(files: DataFrame) -> DataFrame:
    """Tag each listed row with its position in the table, so one row per path can be chosen
    on metadata alone and its bytes joined back without shuffling content."""
    try:
        return files.withColumn(
            "_src", F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
        )
    except AnalysisException:
        return files.withColumn("_src", F.lit(""))


def join_content(index: DataFrame, files: DataFrame) -> DataFrame:
    """Attach file bytes to index rows carrying (path, _src).

    The key names one row of the listing, so no key is hot, and Spark picks the join by its own size
    check: a small index is broadcast to where the bytes are read.
    """
    content = with_source_identity(files).select("path", "_src", "content")
    return index.withColumn("_src", F.coalesce("_src", F.lit(""))).join(content, ["path", "_src"])


def _plane_row(layer_id, z, path, samples: np.ndarray | None, reason: str | None, cast=None) -> dict:
    row = dict(layer_id=layer_id, z=z, path=path, reason=reason, nx=None, ny=None, data=None,
               n_samples=None, n_changed=None, n_wrapped=None, n_rejected=None,
               sum_v=None, checksum=None, max_v=None, n_saturated=None)
    if samples is None:
        return row
    values, n_changed, n_wrapped, n_rejected = cast if cast is not None else vol.cast_uint16(samples)
    ny, nx = samples.shape
    row.update(nx=nx, ny=ny, n_samples=int(samples.size), n_changed=n_changed, n_wrapped=n_wrapped,
               n_rejected=n_rejected)
    if reason is None:
        block = values.reshape(1, ny, nx)
        _, s, c = vol.stats(block, 0, 0, int(z))
        row.update(data=vol.to_bytes(values), sum_v=s, checksum=c,
                   max_v=int(values.max()) if values.size else None,
                   n_saturated=int(np.count_nonzero(values == 65535)))
    return row


def _decode_first_page(layer_id, z, path, content) -> dict:
    buf = bytes(content) if content is not None else b""
    try:
        _, pages = tiff.read_pages(buf)
        samples = tiff.decode_page(buf, pages[0])
    except tiff.TiffError as exc:
        return _plane_row(layer_id, z, path, None, exc.reason)
    cast = vol.cast_uint16(samples)
    reason = tiff.NAN if cast[3] else None
    return _plane_row(layer_id, z, path, samples, reason, cast)


@vol.few_at_once
def _decode_slices(batches):
    for pdf in batches:
        rows = [_decode_first_page(l, z, p, c) for l, z, p, c in zip(pdf.layer_id, pdf.z, pdf.path, pdf.content)]
        yield pd.DataFrame(rows, columns=PLANE_SCHEMA.fieldNames())


def decode_planes(index: DataFrame, files: DataFrame) -> DataFrame:
    """Decode the first page of each indexed slice file (layer_id, z, path, _src).

    Every index row gives one row: ``reason`` is null for a good plane, else why it failed.
    """
    joined = join_content(index.select("layer_id", "z", "path", "_src"), files)
    return joined.select("layer_id", "z", "path", "content").mapInPandas(_decode_slices, PLANE_SCHEMA)


def decode_slice_content(rows: DataFrame) -> DataFrame:
    """Decode the first page of rows that carry their bytes (layer_id, z, path, content)."""
    return rows.select("layer_id", F.col("z").cast("int").alias("z"), "path", "content").mapInPandas(
        _decode_slices, PLANE_SCHEMA
    )


PAGE_SCHEMA = T.StructType(
    [
        T.StructField("layer_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("z", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("compression", T.IntegerType()),
        T.StructField("strip_sizes", T.ArrayType(T.LongType())),
        T.StructField("strips", T.BinaryType()),
    ]
)


@vol.few_at_once
def _split_pages(batches):
    """One row per page of each volume file, carrying the page's raw strip bytes (not decoded)."""
    cols = PAGE_SCHEMA.fieldNames()
    for pdf in batches:
        for layer_id, path, content in zip(pdf.layer_id, pdf.path, pdf.content):
            buf = bytes(content) if content is not None else b""
            try:
                _, pages = tiff.read_pages(buf)
            except tiff.TiffError as exc:
                yield pd.DataFrame([(layer_id, path, None, exc.reason, None, None, None, None, None, None)], columns=cols)
                continue
            rows = []
            for k, page in enumerate(pages):
                blob = b"".join(buf[off : off + cnt] for off, cnt in page.strips)
                rows.append((layer_id, path, k, None, page.width, page.height, page.dtype.str, page.compression,
                             [cnt for _, cnt in page.strips], blob))
            yield pd.DataFrame(rows, columns=cols)


@vol.few_at_once
def _decode_page_rows(batches):
    cols = PLANE_SCHEMA.fieldNames()
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.reason is not None:
                out.append(_plane_row(r.layer_id, r.z, r.path, None, r.reason))
                continue
            sizes = [int(c) for c in r.strip_sizes]
            offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(int).tolist() if sizes else []
            page = tiff.Page(int(r.width), int(r.height), np.dtype(r.dtype), int(r.compression),
                             tuple(zip(offsets, sizes)))
            try:
                samples = tiff.decode_page(bytes(r.strips), page)
            except tiff.TiffError as exc:
                out.append(_plane_row(r.layer_id, r.z, r.path, None, exc.reason))
                continue
            cast = vol.cast_uint16(samples)
            out.append(_plane_row(r.layer_id, r.z, r.path, samples, tiff.NAN if cast[3] else None, cast))
        yield pd.DataFrame(out, columns=cols)


def decode_volumes(index: DataFrame, files: DataFrame) -> DataFrame:
    """Decode every page of each volume file (layer_id, path, _src); page k is plane z = k.

    Pages are split off in the task that holds the file's bytes, spread over tasks by
    (path, page) and decoded in parallel, so a large volume is not decoded by one task. A float
    volume with any NaN or infinity is rejected whole: all its pages carry reason 'nan'.
    """
    joined = join_content(index.select("layer_id", "path", "_src"), files)
    pages = joined.select("layer_id", "path", "content").mapInPandas(_split_pages, PAGE_SCHEMA)
    planes = pages.repartition("path", "z").mapInPandas(_decode_page_rows, PLANE_SCHEMA)
    # Every page of a bad volume is named, so that pages stay spread over tasks instead of meeting by path.
    bad = planes.groupBy("path").agg(F.max("z").alias("last"), F.bool_or(F.col("reason") == tiff.NAN).alias("_nan")).filter("_nan")
    flagged = planes.join(bad.select("path", F.explode(F.sequence(F.lit(0), "last")).alias("z"), "_nan"), ["path", "z"], "left")
    nan = F.col("_nan").isNotNull()
    cleared = {c: F.when(nan, F.lit(None)).otherwise(F.col(c)) for c in ("data", "sum_v", "checksum", "max_v", "n_saturated")}
    return flagged.withColumns(cleared).withColumn(
        "reason", F.when(nan & F.col("reason").isNull(), F.lit(tiff.NAN)).otherwise(F.col("reason"))
    ).select(*PLANE_SCHEMA.fieldNames())


@vol.few_at_once
def _probe(batches):
    for pdf in batches:
        rows = []
        for path, src, content in zip(pdf.path, pdf._src, pdf.content):
            reason, w, h, n, kind = tiff.probe(bytes(content) if content is not None else b"")
            rows.append(dict(path=path, _src=src, reason=reason, width=w or None, height=h or None,
                             n_pages=n or None, sample_type=kind or None))
        yield pd.DataFrame(rows, columns=PROBE_SCHEMA.fieldNames())


def probe_files(index: DataFrame, files: DataFrame) -> DataFrame:
    """Header check of distinct (path, _src) rows: reason (null when good), width, height, n_pages."""
    keys = index.select("path", "_src").distinct()
    joined = join_content(keys, files)
    return joined.select("path", "_src", "content").mapInPandas(_probe, PROBE_SCHEMA)
