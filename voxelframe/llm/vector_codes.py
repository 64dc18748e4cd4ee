"""Compresses vectors into short codes: one byte per part, the number of the nearest codebook entry.

Vectors are cut into equal parts, and each part position learns its own codebook by Lloyd's method in
whole numbers. Parts live with their entry: a block holds parts of one (position, entry, salt), and its
task sums its residents to update the entry. When entries have moved, each task looks for the nearest
entry of its residents; those that keep theirs stay where they are, and only those that change it go
through the next shuffle. The salt spreads a crowded entry over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.storage import shared_folder, stored

SCALE = 1024
SALTS = 16
#: Parts that a task looks at together.
GATHERED = 1 << 16
#: Larger numbers could overflow the distances.
LARGEST = 1 << 17

BLOCKS = ("position int, entry int, salt int, parts binary, sums array<long>, n_parts long, moved boolean")


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equally near ones) and its squared distance, exactly."""
    # Products of numbers below 2^20 add up exactly in doubles, which multiply far faster.
    small = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)) < 1 << 20 and book.shape[1] < 1 << 11
    kind = np.float64 if small else np.int64
    a, b = parts.astype(kind), book.astype(kind)
    distance = (b * b).sum(axis=1) - 2 * (a @ b.T)
    entry = distance.argmin(axis=1)
    return entry, (distance[np.arange(len(a)), entry] + (a * a).sum(axis=1)).astype(np.int64)


def whole_numbers(vectors: pa.Array, width: int, n_parts: int) -> np.ndarray:
    """Scaled and floored components, one row per vector, filled up with zeros to equal parts."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    rows = flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, width * n_parts)
    return np.pad(rows, ((0, 0), (0, width * n_parts - rows.shape[1])))


def _pack(parts: np.ndarray) -> bytes:
    narrow = np.int16 if np.abs(parts).max(initial=0) < 1 << 15 else np.int32
    return parts.astype(narrow).tobytes()


def _unpack(data: bytes, count: int, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype={2: np.int16, 4: np.int32}[len(data) // (count * width)]).reshape(count, width).astype(np.int64)


def _blocks(position: int, before: np.ndarray, parts: np.ndarray, book: np.ndarray) -> Iterator[dict]:
    """Parts that had the entries ``before``, as blocks of their nearest entry: stayed and moved ones apart."""
    entry = nearest(parts, book)[0]
    group = 2 * entry + (entry != before)
    order = np.argsort(group, kind="stable")
    parts, group = parts[order], group[order]
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(begin, [*begin[1:], len(group)]):
        yield {"position": position, "entry": int(group[a] // 2), "salt": TaskContext.get().partitionId() % SALTS,
               "parts": _pack(parts[a:b]), "sums": parts[a:b].sum(axis=0).tolist(), "n_parts": int(b - a), "moved": bool(group[a] % 2)}


def _as_batch(rows: Iterator[dict]) -> pa.RecordBatch:
    schema = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("parts", pa.binary()),
                        ("sums", pa.list_(pa.int64())), ("n_parts", pa.int64()), ("moved", pa.bool_())])
    return pa.RecordBatch.from_pylist(list(rows), schema)


def _gathered(pieces: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Small arrays joined to ones of at least ``GATHERED`` rows; the last one may be shorter."""
    waiting: list[np.ndarray] = []
    for piece in pieces:
        waiting.append(piece)
        if sum(map(len, waiting)) >= GATHERED:
            yield np.concatenate(waiting)
            waiting = []
    if waiting:
        yield np.concatenate(waiting)


def first_blocks(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """All parts of the vectors in blocks of their nearest entry."""
    n_parts, _, width = books.shape

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered((whole_numbers(batch.column(0), width, n_parts) for batch in batches)):
            new = np.full(len(rows), -1)
            yield _as_batch(block for p in range(n_parts) for block in _blocks(p, new, rows[:, p * width : (p + 1) * width], books[p]))

    return vectors.select("vector").mapInArrow(settle, BLOCKS)


def next_blocks(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """Blocks after their entries changed: only parts that moved last time are shuffled to their new owners."""
    width = books.shape[2]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per part: its position, the entry it had and its numbers.
        pieces = (np.column_stack([np.full(count, position), np.full(count, entry), _unpack(data, count, width)])
                  for batch in batches for position, entry, data, count in zip(*(c.to_pylist() for c in batch.columns)))
        for rows in _gathered(pieces):
            for position in np.unique(rows[:, 0]):
                of_it = rows[rows[:, 0] == position]
                yield _as_batch(_blocks(int(position), of_it[:, 1], of_it[:, 2:], books[position]))

    arrived = blocks.where("moved").repartition("position", "entry", "salt")
    residents = blocks.where("not moved").unionByName(arrived)
    return residents.select("position", "entry", "parts", "n_parts").mapInArrow(settle, BLOCKS)


def updated_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the floored mean of its residents; entries without any stay.

    Sums are added up in Spark; what comes back has the size of the codebooks.
    """
    sums = blocks.select("position", "entry", "n_parts", F.posexplode("sums").alias("place", "total"))
    sums = sums.groupBy("position", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n_parts").alias("n_parts")).toPandas()
    books = books.copy()
    books[sums["position"], sums["entry"], sums["place"]] = sums["total"] // sums["n_parts"]
    return books


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has no null, NaN, infinite or huge component and isn't empty."""
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & fine)


def first_books(rows: DataFrame, entries: int, n_parts: int) -> tuple[np.ndarray, int]:
    """The parts of the vectors with the smallest ids, in order: (part, entry, place in the part); and the first one's length."""
    ids = rows.select("id").distinct().orderBy("id").limit(entries).agg(F.max("id")).first()[0]
    if ids is None:
        return np.zeros((n_parts, 0, 0), dtype=np.int64), 0
    first = rows.where(F.col("id") <= ids).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").toPandas()["vector"]
    length = len(first.iloc[0])
    width = -(-length // n_parts)
    whole = whole_numbers(pa.array([v for v in first if len(v) == length]), width, n_parts)
    return whole.reshape(-1, n_parts, width).transpose(1, 0, 2), length


def compress_vectors(rows: DataFrame, entries: int = 256, n_parts: int = 4, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``rows`` (id, vector and any other columns) and the codebooks (part, entry, place in the part).

    The vector's column is replaced by ``code`` (entry numbers in part order, two hexadecimal digits
    each) and ``error`` (squared distance to the entries, in units of 1/1024); columns that already have
    these names are replaced, too.

    Vectors that are null or empty, hold null, NaN, infinite or huge components (2^17 or more), or
    differ in length from that with the smallest id are left out. Rows without an id get a code but
    start no entry; without any id, nothing is returned. Repeated rows each get their code; for the first entries, an id counts once,
    with its smallest vector. An empty table gives an empty result and no codebooks.
    """
    kept = usable_vectors(rows)
    books, length = first_books(kept.where("id is not null"), entries, n_parts)
    others = [c for c in rows.columns if c not in ("vector", "code", "error")]
    coded = kept.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    if not length:
        return coded.limit(0), books
    width = books.shape[2]
    kept = kept.where(F.size("vector") == length)
    folder = shared_folder(rows.sparkSession, "vector-codes")
    for number in range(rounds):
        blocks = next_blocks(blocks, books) if number else first_blocks(kept, books)
        path = f"{folder}/blocks-{number}"
        blocks.write.partitionBy("moved").parquet(path)
        blocks = rows.sparkSession.read.schema(BLOCKS).parquet(path)
        books = updated_books(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch.column(batch.num_columns - 1), width, n_parts)
            found = [nearest(whole[:, p * width : (p + 1) * width], books[p]) for p in range(n_parts)]
            codes = [bytes(row).hex() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(error, pa.int64())],
                                             [*others, "code", "error"])

    return kept.select(*others, "vector").mapInArrow(encode, coded.schema), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, its error, the summed error of its label and a digest of the codebooks."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    codes, books = compress_vectors(rows)
    codes = stored(codes, shared_folder(spark, "embedding-codes"))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
