"""Multi-resolution pyramids: per-level factors, chunk sizes and pooling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.functions import constants as C
from voxelframe.operators import chunks as ch

Materialize = Callable[[DataFrame, str], DataFrame]


def _ceil_div(a: Column, b: Column) -> Column:
    return F.floor((a + b - 1) / b).cast("int")


def _adaptive_step_sql(levels: int) -> str:
    """One higher-order expression folding the level rule over mips 1..levels (constant size)."""
    n = "greatest(acc.x, acc.y, acc.z)"
    p = "least(acc.x, acc.y, acc.z)"
    m = f"(acc.x + acc.y + acc.z - {n} - {p})"
    r1 = f"(NOT acc.cube AND 2 * {n} >= 3 * {m})"
    r2 = f"(NOT acc.cube AND NOT {r1} AND 2 * {n} >= 3 * {p})"
    r3 = f"(NOT {r1} AND NOT {r2})"

    def factor(axis: str) -> str:
        return f"IF({r3} OR ({r1} AND acc.{axis} = {n}) OR ({r2} AND acc.{axis} != {p}), 2, 1)"

    fx, fy, fz = factor("x"), factor("y"), factor("z")
    step = (
        f"named_struct('x', acc.x div {fx}, 'y', acc.y div {fy}, 'z', acc.z div {fz}, 'cube', acc.cube OR {r3}, "
        f"'out', concat(acc.out, array(named_struct('mip', i, 'fx', {fx}, 'fy', {fy}, 'fz', {fz}, "
        f"'size_x', acc.x div {fx}, 'size_y', acc.y div {fy}, 'size_z', acc.z div {fz}))))"
    )
    init = (
        "named_struct('x', cast(size_x as bigint), 'y', cast(size_y as bigint), 'z', cast(size_z as bigint), "
        "'cube', false, 'out', cast(array() as array<struct<mip:int, fx:int, fy:int, fz:int, "
        "size_x:bigint, size_y:bigint, size_z:bigint>>))"
    )
    return f"aggregate(sequence(1, {levels}), {init}, (acc, i) -> {step}).out"


def adaptive_factors(extents: DataFrame, levels: int = 5) -> DataFrame:
    """Factors that pull voxel counts towards a cube, from (layer_id, size_x, size_y, size_z).

    With current extents N >= M >= P: if 2N >= 3M halve only the longest axis; else if 2N >= 3P halve
    the two longest; else halve all three at this and every later level. Extents are floored between
    steps. Returns layer_id, mip, fx, fy, fz, size_x, size_y, size_z (extent after the step).
    """
    return extents.select("layer_id", F.explode(F.expr(_adaptive_step_sql(levels))).alias("r")).select(
        "layer_id", *[F.col(f"r.{c}").cast("int").alias(c) for c in ("mip", "fx", "fy", "fz", "size_x", "size_y", "size_z")]
    )


def level_params(extents: DataFrame, factors: DataFrame, chunk: Column | tuple[int, int, int] | None = None) -> DataFrame:
    """Pooling parameters of one level from current extents (layer_id, size_*) and factors (layer_id, fx, fy, fz).

    Output extent is ceil(size / factor). ``chunk`` is a fixed chunk size or None for 64 x factor.
    """
    j = extents.select("layer_id", "method", "size_x", "size_y", "size_z").join(
        factors.select("layer_id", "fx", "fy", "fz"), "layer_id"
    )
    if chunk is None:
        cs = [F.col(f"f{a}") * 64 for a in "xyz"]
    else:
        cs = [F.lit(v) for v in chunk]
    return j.select(
        "layer_id", "method", "fx", "fy", "fz",
        *[c.cast("int").alias(f"c{a}") for c, a in zip(cs, "xyz")],
        *[_ceil_div(F.col(f"size_{a}"), F.col(f"f{a}")).alias(f"s{a}") for a in "xyz"],
    )


def _next_extents(params: DataFrame) -> DataFrame:
    return params.select(
        "layer_id", "method", F.col("sx").alias("size_x"), F.col("sy").alias("size_y"), F.col("sz").alias("size_z")
    )


def _fixed(extents: DataFrame, f: tuple[int, int, int]) -> DataFrame:
    return extents.select("layer_id", *[F.lit(v).alias(f"f{a}") for v, a in zip(f, "xyz")])


def build_levels(
    mip0: DataFrame,
    extents: DataFrame,
    n_levels: int,
    factors_for: Callable[[int, DataFrame], DataFrame],
    chunk_for: Callable[[int], tuple[int, int, int] | None],
    exact: bool = False,
    materialize: Materialize | None = None,
) -> list[tuple[DataFrame, DataFrame]]:
    """Pool ``n_levels`` mips, each from the one before; returns [(chunks, params)] for mips 1..n.

    ``extents`` carries each layer's ``method`` ('mean' or 'mode'); layers are split by method so
    images and segmentations build in one job. ``materialize`` stores each level before the next.
    """
    out = []
    level, ext = mip0, extents
    for mip in range(1, n_levels + 1):
        params = level_params(ext, factors_for(mip, ext), chunk_for(mip))
        if materialize is not None:
            params = materialize(params, f"params_mip{mip}")
        nxt = ch.pool_level(level, params, exact=exact)
        if materialize is not None:
            nxt = materialize(nxt, f"mip{mip}")
        out.append((nxt, params))
        level, ext = nxt, _next_extents(params)
    return out


def with_method(scales: DataFrame) -> DataFrame:
    """Extents of layers with their pooling method: mean for images, mode for segmentations."""
    return scales.select(
        "layer_id", "size_x", "size_y", "size_z",
        F.when(F.col("layer_type") == "segmentation", "mode").otherwise("mean").alias("method"),
    )


def inplane_levels(mip0: DataFrame, extents: DataFrame, levels: int = 4, materialize: Materialize | None = None):
    """Mips 1..levels halving x and y, each the floor of the exact mean over its mip-0 cell."""
    return build_levels(mip0, extents, levels, lambda m, e: _fixed(e, (2, 2, 1)), lambda m: C.PYRAMID_CHUNK,
                        exact=True, materialize=materialize)


def fixed_levels(mip0: DataFrame, extents: DataFrame, levels: int = 5, materialize: Materialize | None = None):
    """Mip 1 by 2x2x1, then 2x2x2, each pooled from the stored level before, chunked 128x128x64."""
    return build_levels(mip0, extents, levels, lambda m, e: _fixed(e, (2, 2, 1) if m == 1 else (2, 2, 2)),
                        lambda m: C.PYRAMID_CHUNK, materialize=materialize)


def adaptive_levels(mip0: DataFrame, extents: DataFrame, levels: int = 5, materialize: Materialize | None = None):
    """Shape-adaptive factors from the mip-0 extent; mip 1 chunked 128x128x64, later mips 64 x factor."""
    factors = adaptive_factors(extents.select("layer_id", "size_x", "size_y", "size_z"), levels)

    def factors_for(mip, _ext):
        return factors.filter(F.col("mip") == mip)

    return build_levels(mip0, extents, levels, factors_for, lambda m: C.PYRAMID_CHUNK if m == 1 else None,
                        materialize=materialize)


def level_stats(levels, key: str = "layer_id") -> DataFrame:
    """Chunk statistics of every level: key, mip, chunk_name, n_voxels, sum_v, checksum."""
    dfs = [ch.summary(ch.chunk_stats(lv), key) for lv, _ in levels]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
