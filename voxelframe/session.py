"""Spark session defaults and access to named tables."""

from __future__ import annotations

import contextvars
import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_SHARED_CUTS: contextvars.ContextVar[list | None] = contextvars.ContextVar("voxelframe_shared_cuts", default=None)


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "voxelframe", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session tuned for chunk payloads: AQE on, UTC, Arrow batches sized for ~2 MiB rows.

    ``checkpoint_dir`` names the shared folder that layer output and lineage cuts go to; on a
    cluster it must be visible to every executor.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Chunk rows are up to a few MiB: keep Arrow batches and parquet reader batches small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
        .config("spark.sql.parquet.columnarReaderBatchSize", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named parquet table from a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local-mode session without one gets a fresh temporary folder; on a cluster an unset
    folder is an error, since task-local disks are not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for layer output")
        # The setting cannot change in a running session; the context's folder serves instead.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="voxelframe-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.removeprefix("file:").rstrip("/") or "/"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's output, inside the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materializer(folder: str):
    """Returns ``store(df, name)``: write ``df`` as parquet under ``folder`` and read it back.

    Storing a level before the next is made cuts the lineage, so a lost executor costs one
    level's recomputation, not the whole pyramid.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    return store


def shares_lineage_cuts(fn):
    """Within one call of ``fn``, a table cut twice by ``cut_lineage`` is computed and stored once.

    Jobs build several steps from the same per-request tables; the first cut of a plan is reused
    by every later cut of a semantically equal plan made during the same call.
    """

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        token = _SHARED_CUTS.set([])
        try:
            return fn(*args, **kwargs)
        finally:
            _SHARED_CUTS.reset(token)

    return wrapper


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a table in the checkpoint folder and continue from the stored copy.

    Used for small per-request tables (extents, violations, scales) that many later steps
    join with: the stored copy keeps every later plan small and computes the table once.
    """
    shared = _SHARED_CUTS.get()
    key = df.semanticHash() if shared is not None else None
    if shared is not None:
        for k, source, stored in shared:
            if k == key and source.sameSemantics(df):
                return stored
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    if shared is not None:
        shared.append((key, df, stored))
    return stored
