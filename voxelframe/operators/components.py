"""Splits labels into connected pieces: union-find inside chunks, then merging of pieces across chunk borders."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import volume as vol
from voxelframe.session import cut_lineage

_PIECE = "layer_id string, label int, piece long, n_voxels long, x_min int, x_max int, y_min int, y_max int, z_min int, z_max int"
_FACE = "layer_id string, axis int, border int, u int, v int, upper boolean, labels binary, pieces binary"


def connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and edges (a, b), the smallest node that each one is connected with."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            further = root[root]
            if (further == root).all():
                break
            root = further
    return root


def label_pieces(block: np.ndarray) -> np.ndarray:
    """For each voxel of a (z, y, x) block, the first voxel of its piece; neighbours share a face and a label above 0."""
    number = np.arange(block.size).reshape(block.shape)
    a, b = [], []
    for axis in range(3):
        low, high = (tuple(cut if k == axis else slice(None) for k in range(3)) for cut in (slice(None, -1), slice(1, None)))
        same = (block[low] == block[high]) & (block[low] > 0)
        a.append(number[low][same])
        b.append(number[high][same])
    return connect(block.size, np.concatenate(a), np.concatenate(b)).reshape(block.shape)


def _voxel_numbers(r, flat: np.ndarray) -> np.ndarray:
    """Numbers in the whole layer of the voxels that have these numbers in a chunk."""
    z, y, x = np.unravel_index(flat, (r.nz, r.ny, r.nx))
    return (x + r.x0) + r.size_x * ((y + r.y0) + r.size_y * (z + r.z0).astype(np.int64))


def _pieces(batches):
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            block = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            z, y, x = np.nonzero(block)
            roots, piece, n = np.unique(label_pieces(block)[z, y, x], return_inverse=True, return_counts=True)
            out = {"layer_id": r.layer_id, "label": block.reshape(-1)[roots].astype(np.int32), "piece": _voxel_numbers(r, roots), "n_voxels": n}
            for axis, place, start in (("x", x, r.x0), ("y", y, r.y0), ("z", z, r.z0)):
                for name, extreme, first in (("min", np.minimum, 1 << 30), ("max", np.maximum, -1)):
                    found = np.full(len(roots), first)
                    extreme.at(found, piece, place)
                    out[f"{axis}_{name}"] = found + start
            yield pd.DataFrame(out)


@vol.few_at_once
def _faces(batches):
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            block = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            numbers = _voxel_numbers(r, label_pieces(block).ravel()).reshape(block.shape)
            start, size, extent = (r.z0, r.y0, r.x0), block.shape, (r.size_z, r.size_y, r.size_x)
            for axis in range(3):
                u, v = (start[k] for k in range(3) if k != axis)
                for upper, place, border in ((True, 0, start[axis]), (False, size[axis] - 1, start[axis] + size[axis])):
                    if 0 < border < extent[axis]:
                        out.append((r.layer_id, axis, border, u, v, upper, vol.to_bytes(block.take(place, axis)),
                                    np.ascontiguousarray(numbers.take(place, axis)).tobytes()))
        yield pd.DataFrame(out, columns=["layer_id", "axis", "border", "u", "v", "upper", "labels", "pieces"])


def _touching(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairs of pieces that meet at a border between two chunks."""
    pairs = np.zeros((0, 2), dtype=np.int64)
    sides = pdf.drop_duplicates("upper")
    if len(sides) == 2:
        labels = [np.frombuffer(data, dtype="<u2") for data in sides.labels]
        pieces = [np.frombuffer(data, dtype=np.int64) for data in sides.pieces]
        same = (labels[0] == labels[1]) & (labels[0] > 0)
        pairs = np.unique(np.column_stack([pieces[0][same], pieces[1][same]]), axis=0)
    return pd.DataFrame({"layer_id": pdf.layer_id.iloc[0], "a": pairs.max(axis=1, initial=0), "b": pairs.min(axis=1, initial=1 << 62)})


def merge_pieces(pairs: DataFrame) -> DataFrame:
    """(layer_id, piece, first) from pairs (layer_id, a > b): the smallest piece that each is connected with.

    Every step hangs each piece's neighbours on the smallest of them, larger ones first, until nothing
    changes. Chains get shorter by a factor in each step, however many chunks they cross.
    """
    name, before = "layer_id", None
    pairs = cut_lineage(pairs.distinct())
    for _ in count():
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("layer_id", "a", "b") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.unionByName(pairs.select(name, F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(name, "a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, [name, "a"]).select(name, F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy(name, "a").agg(F.min("b").alias("low"))
        small = large.join(least, [name, "a"]).where("b != low").select(name, F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = cut_lineage(small.unionByName(least.select(name, "a", F.col("low").alias("b"))).distinct())
    return pairs.select(name, F.col("a").alias("piece"), F.col("b").alias("first"))


def label_components(chunks: DataFrame, scales: DataFrame) -> DataFrame:
    """Connected pieces of every label above 0: layer_path, label, first_voxel, n_voxels and their bounding box.

    Voxels are neighbours if they share a face. ``first_voxel`` is the smallest x + size_x (y + size_y z) in
    the piece. ``scales`` gives each layer's extent; chunks lie on one grid per layer, and missing ones link nothing.
    """
    sized = chunks.join(scales.select(F.col("layer_path").alias("layer_id"), "size_x", "size_y", "size_z"), "layer_id")
    border = sized.mapInPandas(_faces, _FACE).groupBy("layer_id", "axis", "border", "u", "v")
    first = merge_pieces(border.applyInPandas(_touching, "layer_id string, a long, b long"))
    whole = sized.mapInPandas(_pieces, _PIECE).join(first, ["layer_id", "piece"], "left").withColumn("first", F.coalesce("first", "piece"))
    return whole.groupBy(F.col("layer_id").alias("layer_path"), "label", F.col("first").alias("first_voxel")).agg(
        F.sum("n_voxels").alias("n_voxels"), *(f(f"{a}_{n}").alias(f"{a}_{n}") for a in "xyz" for n, f in (("min", F.min), ("max", F.max))))
