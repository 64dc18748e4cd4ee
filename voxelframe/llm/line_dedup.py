"""Removes lines that many documents repeat, by probing a sharded minimal perfect hash.

One pass counts the documents of every long line. The lines that reach the limit go into shards;
each shard is a minimal perfect hash over its line hashes, which leads to three flat arrays: a
fingerprint that recognises the line, its document count and the document that keeps it. A second
pass over the documents probes those arrays in place, so neither texts nor lines are joined or
shuffled, and a line that a third of all documents hold costs no task more than any other.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table, shared_folder, stored
from voxelframe.llm.text import SPACES, mix, text_slices

#: Line hashes that a shard is sized for; a shard takes about 18 bytes for each.
SHARD_KEYS = 1_000_000
#: Shards that a Python worker keeps between probes.
SHARDS_KEPT = 8
#: Bits per remaining key in each level of the hash.
SPARSENESS = 2
NO_DOCUMENT = -(1 << 63)

SHARD_SCHEMA = "shard long, level_bits array<long>, bits binary, fingerprints binary, counts binary, keepers binary"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ends stripped of ASCII white space, A-Z lower-cased."""
    return line.strip(SPACES).lower()


def long_enough(key: bytes, min_chars: int) -> bool:
    """Whether a key has ``min_chars`` code points."""
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def line_hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


class PerfectHash:
    """Maps each of n known 64-bit keys to its own number below n; other keys get any number or -1.

    Every level is a bit array over the keys that the levels before left. A key owns its bit when no
    other key falls on it; its number is the count of set bits before that one.
    """

    def __init__(self, level_bits: list[int], words: np.ndarray):
        self.level_bits, self.words = level_bits, words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @staticmethod
    def _position(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + salt) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Keys must be distinct."""
        sizes, parts, left = [], [], keys
        while len(left):
            bits = -(-len(left) * SPARSENESS // 64) * 64
            at = cls._position(left, len(sizes), bits)
            alone = np.bincount(at, minlength=bits) == 1
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(bits)
            left = left[~alone[at]]
        return cls(sizes, np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, dtype=np.int64)
        left, offset = np.arange(len(keys)), 0
        for level, bits in enumerate(self.level_bits):
            at = self._position(keys[left], level, bits) + offset
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left, offset = left[~hit], offset + bits
        return out


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    slots = rows["slot_hash"].to_numpy().view(np.uint64)
    table = PerfectHash.build(slots)
    order = np.argsort(table.find(slots))
    arrays = [rows[c].to_numpy()[order].tobytes() for c in ("fingerprint", "n_docs", "keeper")]
    return pd.DataFrame([[key[0], table.level_bits, table.words.tobytes(), *arrays]],
                        columns=["shard", "level_bits", "bits", "fingerprints", "counts", "keepers"])


def line_index(docs: DataFrame, folder: str, min_chars: int, min_docs: int) -> int:
    """Store the shards of all lines that ``min_docs`` documents hold; returns their number."""

    def document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                found, ids = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), texts):
                    keys = {k for k in map(line_key, text.split(b"\n")) if long_enough(k, min_chars)}
                    found += map(line_hash, keys)
                    ids += [NO_DOCUMENT if doc_id is None else doc_id] * len(keys)
                pairs = np.frombuffer(b"".join(found), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids, pa.int64())],
                    ["slot_hash", "fingerprint", "doc_id"])

    lines = (docs.select("doc_id", "text").mapInArrow(document_lines, "slot_hash long, fingerprint long, doc_id long")
             .groupBy("slot_hash", "fingerprint").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
             .where(F.col("n_docs") >= min_docs))
    lines = stored(lines, f"{folder}/lines")
    shards = max(1, -(-lines.count() // SHARD_KEYS))
    # Two lines whose first 64 bits agree cannot share a shard's slots: the rarer of them goes to a spare shard.
    spare = F.row_number().over(Window.partitionBy("slot_hash").orderBy(F.desc("n_docs"), "fingerprint")) - 1
    (lines.withColumn("shard", F.pmod("slot_hash", F.lit(shards)) + spare * shards)
     .groupBy("shard").applyInPandas(_build_shard, SHARD_SCHEMA)
     .write.partitionBy("shard").parquet(f"{folder}/shards"))
    return shards


class LineShards:
    """Reads shards from the shared folder as they are asked for and keeps a few of them."""

    def __init__(self, folder: str):
        self.folder, self.kept = folder, OrderedDict()
        self.files, path = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        self.paths = defaultdict(list)
        for f in self.files.get_file_info(pafs.FileSelector(path, recursive=True, allow_not_found=True)):
            if f.path.endswith(".parquet"):
                self.paths[int(f.path.split("shard=")[1].split("/")[0])].append(f.path)

    def shard(self, number: int):
        if number not in self.kept:
            row = ds.dataset(self.paths[number], filesystem=self.files).to_table().to_pylist()[0]
            self.kept[number] = (PerfectHash(row["level_bits"], np.frombuffer(row["bits"], dtype=np.uint64)),
                                 *(np.frombuffer(row[c], dtype=np.int64) for c in ("fingerprints", "keepers")))
            if len(self.kept) > SHARDS_KEPT:
                self.kept.popitem(last=False)
        self.kept.move_to_end(number)
        return self.kept[number]

    def keepers(self, hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """For rows of 128-bit hashes: whether each is indexed, and the document that keeps it."""
        known, keeper = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
        home = hashes[:, 0] % shards
        for number in self.paths:
            mine = np.flatnonzero(home == number % shards)
            if not len(mine):
                continue
            table, fingerprints, owners = self.shard(number)
            slot = table.find(hashes[mine, 0].view(np.uint64))
            hit = (slot >= 0) & (fingerprints[slot] == hashes[mine, 1])
            known[mine[hit]], keeper[mine[hit]] = True, owners[slot[hit]]
        return known, keeper


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Texts without the lines that at least ``min_docs`` documents hold, except in one of them.

    Texts are split at \\n. Lines count as equal by ``line_key``; only keys of ``min_chars`` code
    points or more are looked at. The document with the largest ``doc_id`` keeps all its copies.

    Returns ``docs`` with ``text`` replaced and two more columns, ``n_lines`` (before dropping) and
    ``n_dropped``; columns of those names are overwritten. A null or empty text is one empty line
    and becomes the empty text. Rows that repeat a ``doc_id`` count as documents each and share the
    verdict. A null ``doc_id`` counts as a document, smaller than any other. An empty table gives
    an empty result. Other columns pass unchanged.

    The index lies in the folder of ``spark.checkpoint.dir``, which workers open through pyarrow
    (local or mounted folders, HDFS, S3, GCS).
    """
    folder = shared_folder(docs.sparkSession, "line-index")
    docs = docs.drop("n_lines", "n_dropped")
    shards = line_index(docs, folder, min_chars, min_docs)
    names = docs.columns

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineShards(f"{folder}/shards")
        for batch in batches:
            for part, texts in text_slices(batch):
                lines = [t.split(b"\n") for t in texts]
                where, found = [], []
                for i, own in enumerate(lines):
                    for j, line in enumerate(own):
                        if len(line) >= min_chars and long_enough(key := line_key(line), min_chars):
                            where.append((i, j))
                            found.append(line_hash(key))
                known, keeper = index.keepers(np.frombuffer(b"".join(found), dtype=np.int64).reshape(-1, 2), shards)
                ids = part.column(names.index("doc_id")).to_pylist()
                dropped = [set() for _ in texts]
                for k in np.flatnonzero(known):
                    i, j = where[k]
                    if keeper[k] != (NO_DOCUMENT if ids[i] is None else ids[i]):
                        dropped[i].add(j)
                kept = [b"\n".join(x for j, x in enumerate(own) if j not in gone) if gone else t
                        for t, own, gone in zip(texts, lines, dropped)]
                columns = dict(zip(names, part.columns)) | {
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                    "n_lines": pa.array(map(len, lines), pa.int64()), "n_dropped": pa.array(map(len, dropped), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(probe, docs.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema)


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many repeated ones went, and a digest of the text that is left."""
    out = drop_repeated_lines(documents_table(spark, folder).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
