"""Removes passages of 200 bytes or more that occur elsewhere in the corpus, byte by byte.

Suffix arrays find them. An array doesn't hold every suffix: of the 101 runs of 100 bytes in a window of
200 bytes, the one with the smallest fingerprint is picked, so equal windows pick the same suffix, and
about one byte in fifty starts an entry. Entries are ordered by the fingerprint of their first 100 bytes,
then by that of the whole stretch of windows that picked them.

Arrays form a family of levels. Each batch of text gets its own array, cut into routes by fingerprint. Up
to 64 arrays of one level are merged into an array of the next, and the merge scan finds the neighbours
that match. Entries with equal stretches mark all of their windows as repeated, and one of them goes on.
At the top, some entries have the same first bytes as others but other surroundings: these lie at the ends
of repeated passages. There every window is compared by its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table, shared_folder, stored
from voxelframe.llm.text import mix, text_slices

LENGTH, BEGINNING = 200, 100
CHOICES = LENGTH - BEGINNING + 1
#: Windows whose fingerprints are computed at once.
CHUNK = 1 << 17
_PLACE = np.uint64((1 << 18) - 1)

ENTRY = np.dtype([("begin", "u8"), ("stretch", "u8"), ("doc", "i8"), ("twin", "i4"), ("first", "i4"), ("n", "u1"), ("known", "u1")])
#: Entries of one batch, arrays merged at once, and text behind one route at the top level.
BATCH_ENTRIES, FAN_IN, ROUTE_BYTES = 1 << 20, 64, 1 << 25
#: Ends of repeated passages that are compared in one task, and how many of them may begin alike there.
ENDS_PER_ROUTE, CROWD = 20_000, 10_000

LEVEL = "batch long, route int, entries binary, n_entries int, doc long, twin int, first int, last int"
ENDS = "begin long, crowd long, doc long, twin int, first int, n int, known int"
MARKS = "doc long, twin int, first int, last int"


def _factors(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code per byte, and the powers of an odd number and of its inverse, for fingerprints of byte runs."""
    base = 0x9E3779B97F4A7C15
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        power = np.full(size, factor, dtype=np.uint64)
        power[0] = 1
        powers.append(np.multiply.accumulate(power))
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)), *powers


def pick_suffixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all windows (``doc`` and ``twin`` unset, ``first`` counted in its text) and their text numbers."""
    code, power, inverse = _factors(CHUNK + LENGTH)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    text_begins = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))))
    found = [np.zeros(0, dtype=ENTRY)]
    place = [np.zeros(0, dtype=np.int64)]
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        piece = data[start : start + CHUNK + LENGTH - 1]
        windows = len(piece) - LENGTH + 1
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(code[piece] * power[: len(piece)], out=total[1:])
        begin = mix((total[BEGINNING:] - total[:-BEGINNING]) * inverse[: len(piece) - BEGINNING + 1])
        low, width = (begin & ~_PLACE) | np.arange(len(begin), dtype=np.uint64), 1
        while 2 * width <= CHOICES:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if width < CHOICES:
            low = np.minimum(low[: width - CHOICES], low[CHOICES - width :])
        picked = (low & _PLACE).astype(np.int64)
        # Windows that reach over the end of a text don't count.
        ends = text_begins[np.searchsorted(text_begins, start, "right") : np.searchsorted(text_begins, start + len(piece), "left")] - start
        over = np.bincount(np.clip(ends - LENGTH + 1, 0, windows), minlength=windows + 1) - np.bincount(
            np.minimum(ends, windows), minlength=windows + 1)
        inside = np.cumsum(over)[:windows] == 0
        group = np.where(inside, picked, -1)
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        last = np.concatenate((first[1:], [windows])) - 1
        first, last = first[group[first] >= 0], last[group[first] >= 0]
        rows = np.zeros(len(first), dtype=ENTRY)
        rows["begin"] = begin[picked[first]]
        rows["stretch"] = mix((total[last + LENGTH] - total[first]) * inverse[first] + (picked[first] - first).astype(np.uint64))
        rows["n"] = last - first + 1
        found.append(rows)
        place.append(first + start)
    rows, place = np.concatenate(found), np.concatenate(place)
    text = np.searchsorted(text_begins, place, "right") - 1
    rows["first"] = place - text_begins[text]
    return rows, text


def merge_scan(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One array of all entries, each stretch once; and the entries that turn out to be repeated."""
    rows = rows[np.lexsort((rows["stretch"], rows["begin"]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows["begin"][1:] != rows["begin"][:-1]) | (rows["stretch"][1:] != rows["stretch"][:-1])
    run = np.cumsum(new) - 1
    again = np.bincount(run, minlength=1)[run] > 1
    found = rows[again & (rows["known"] == 0)]
    rows["known"] |= again
    return rows[new], found


def _pack(rows: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(rows[name].tobytes() for name in ENTRY.names), 1)


def _unpack(data: bytes, count: int) -> np.ndarray:
    rows, data, at = np.zeros(count, dtype=ENTRY), zstandard.decompress(data), 0
    for name in ENTRY.names:
        rows[name] = np.frombuffer(data, dtype=ENTRY[name], count=count, offset=at)
        at += count * ENTRY[name].itemsize
    return rows


def _level_rows(batch: int, routes: np.ndarray, rows: np.ndarray, found: np.ndarray) -> pa.Table:
    """Arrays per route, followed by the repeated stretches as ranges of bytes."""
    order = np.argsort(routes, kind="stable")
    names, begin = np.unique(routes[order], return_index=True)
    parts = [rows[part] for part in np.split(order, begin[1:])] if len(rows) else []
    n, m = len(parts), len(found)
    last = found["first"] + found["n"].astype(np.int32) + (LENGTH - 1)
    columns = {"batch": pa.array([batch] * n + [None] * m, pa.int64()), "route": pa.array(names.tolist() + [None] * m, pa.int32()),
               "entries": pa.array([_pack(part) for part in parts] + [None] * m, pa.binary()),
               "n_entries": pa.array([len(part) for part in parts] + [None] * m, pa.int32())}
    for name, values, kind in (("doc", found["doc"], pa.int64()), ("twin", found["twin"], pa.int32()),
                               ("first", found["first"], pa.int32()), ("last", last, pa.int32())):
        columns[name] = pa.concat_arrays([pa.nulls(n, kind), pa.array(values, kind)])
    return pa.table(columns)


def batch_arrays(docs: DataFrame, routes: int) -> DataFrame:
    """The lowest level: one array per batch of text and route, and what repeats within a batch."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, number = [], TaskContext.get().partitionId() << 32

        def passed_on() -> Iterator[pa.RecordBatch]:
            rows, found = merge_scan(np.concatenate(waiting))
            waiting.clear()
            yield from _level_rows(number, (rows["begin"] % np.uint64(routes)).astype(np.int32), rows, found).to_batches()

        for batch in batches:
            for part, texts in text_slices(batch):
                rows, text = pick_suffixes(texts)
                rows["doc"], rows["twin"] = part.column(0).to_numpy()[text], part.column(1).to_numpy()[text]
                waiting.append(rows)
                if sum(map(len, waiting)) >= BATCH_ENTRIES:
                    yield from passed_on()
                    number += 1
        if waiting:
            yield from passed_on()

    return docs.select("doc", "twin", "text").mapInArrow(index, LEVEL)


def differing_ends(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of a top array begin like others that aren't all known to repeat; and how many begin alike."""
    begin = np.flatnonzero(np.concatenate(([True], rows["begin"][1:] != rows["begin"][:-1])))[: len(rows)]
    crowd = np.diff(begin, append=len(rows))
    unknown = np.add.reduceat(rows["known"] == 0, begin, dtype=np.int64) > 0 if len(rows) else crowd > 0
    return np.repeat((crowd > 1) & unknown, crowd), np.repeat(crowd, crowd)


def next_level(level: DataFrame, top: bool) -> DataFrame:
    """Merge up to ``FAN_IN`` arrays of a route into one, and say what repeats between them.

    At the ``top``, where nothing is left to merge with, only the ends of passages stay.
    """

    def merge(key: tuple[pa.Scalar, ...], arrays: pa.Table) -> pa.Table:
        rows = [_unpack(data, n) for data, n in zip(*(arrays.column(c).to_pylist() for c in ("entries", "n_entries")))]
        rows, found = merge_scan(np.concatenate(rows))
        if top:
            rows = rows[differing_ends(rows)[0]]
        return _level_rows(key[1].as_py(), np.full(len(rows), key[0].as_py(), dtype=np.int32), rows, found)

    arrays = level.where("route is not null").select("route", "batch", "entries", "n_entries")
    return arrays.groupBy("route", "batch").applyInArrow(merge, LEVEL)


def passage_ends(level: DataFrame) -> DataFrame:
    """Entries of the top level that begin like others but have other surroundings, where one of them isn't known to repeat."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, n in zip(*(c.to_pylist() for c in batch.columns)):
                rows = _unpack(data, n)
                wanted, crowd = differing_ends(rows)
                rows, crowd = rows[wanted], crowd[wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["begin"].view(np.int64) if len(rows) else [], pa.int64()), pa.array(crowd, pa.int64()),
                     pa.array(rows["doc"], pa.int64()), pa.array(rows["twin"], pa.int32()), pa.array(rows["first"], pa.int32()),
                     pa.array(rows["n"].astype(np.int32)), pa.array(rows["known"].astype(np.int32))],
                    ["begin", "crowd", "doc", "twin", "first", "n", "known"])

    return level.where("route is not null").select("entries", "n_entries").mapInArrow(scan, ENDS)


def window_prints(text: bytes, first: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Fingerprints of the ``n`` windows from ``first`` on, for each entry of a text."""
    code, power, inverse = _factors(CHOICES + LENGTH)
    data, prints = np.frombuffer(text, dtype=np.uint8), []
    for k in range(0, len(first), 256):
        place = np.minimum(first[k : k + 256, None] + np.arange(CHOICES + LENGTH), len(data) - 1)
        total = np.cumsum(code[data[place]] * power, axis=1)
        total = np.concatenate([np.zeros((len(total), 1), dtype=np.uint64), total], axis=1)
        values = mix((total[:, LENGTH : LENGTH + CHOICES] - total[:, :CHOICES]) * inverse[:CHOICES])
        prints += [row[:count].tobytes() for row, count in zip(values, n[k : k + 256])]
    return prints


def zipped(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed bytes in place of ``text``, its last column, as a join with many rows shuffles all texts."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zstandard.compress(text or b"", 3) for text in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], docs_columns)

    docs_columns = docs.columns
    return docs.mapInArrow(compress, docs.withColumn("text", F.lit(b"")).schema)


def repeated_windows(docs: DataFrame, ends: DataFrame, routes: int, crowd: int) -> DataFrame:
    """Ranges of bytes covered by repeated windows at the ends of passages.

    Ends that begin alike are compared in one task, but for crowds of more than ``crowd``: their windows
    are counted one by one in Spark.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, twin, text, rows in zip(*(c.to_pylist() for c in batch.columns)):
                first, n = (np.array([row[name] for row in rows], dtype=np.int64) for name in ("first", "n"))
                prints = window_prints(zstandard.decompress(text), first, n)
                yield pa.RecordBatch.from_pylist([row | {"doc": doc, "twin": twin, "prints": p} for row, p in zip(rows, prints)], schema)

    def compare(rows: pa.Table) -> pa.Table:
        n = rows.column("n").to_numpy()
        prints = np.frombuffer(b"".join(rows.column("prints").to_pylist()), dtype=np.uint64)
        owner = np.repeat(np.arange(len(n)), n)
        begin = rows.column("begin").to_numpy()[owner]
        order = np.lexsort((prints, begin))
        same = (prints[order][1:] == prints[order][:-1]) & (begin[order][1:] == begin[order][:-1])
        repeated = np.zeros(len(prints), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated &= rows.column("known").to_numpy()[owner] == 0
        at = np.flatnonzero(repeated)
        # Runs of windows that follow each other in one entry make one range.
        begins = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(owner[at]) != 0)))[: len(at)]
        a, b = at[begins], at[np.concatenate((begins[1:], [True]))[: len(at)]]
        offset = rows.column("first").to_numpy() - (np.cumsum(n) - n)
        return pa.table([rows.column("doc").take(pa.array(owner[a])), rows.column("twin").take(pa.array(owner[a])),
                         pa.array(a + offset[owner[a]], pa.int32()), pa.array(b + offset[owner[a]] + LENGTH, pa.int32())],
                        ["doc", "twin", "first", "last"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(0).to_numpy()
            owner = pa.array(np.repeat(np.arange(len(n)), n))
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(batch.column(1).to_numpy(), n)
            prints = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*(c.take(owner) for c in batch.columns[3:]), pa.array(place, pa.int32()), pa.array(prints)],
                                             ["doc", "twin", "begin", "known", "first", "print"])

    schema = pa.schema([("doc", pa.int64()), ("twin", pa.int32()), ("begin", pa.int64()), ("first", pa.int32()), ("n", pa.int32()),
                        ("known", pa.int32()), ("route", pa.int32()), ("prints", pa.binary())])
    route = F.when(F.col("crowd") <= crowd, F.pmod(F.xxhash64("begin"), F.lit(routes)).cast("int"))
    wanted = ends.groupBy("doc", "twin").agg(F.collect_list(F.struct("begin", "first", "n", "known", route.alias("route"))).alias("ends"))
    described = zipped(docs).join(wanted, ["doc", "twin"]).select("doc", "twin", "text", "ends").mapInArrow(
        describe, "doc long, twin int, begin long, first int, n int, known int, route int, prints binary")
    found = described.where("route is not null").groupBy("route").applyInArrow(compare, MARKS)
    if ends.where(F.col("crowd") > crowd).isEmpty():
        return found
    windows = described.where("route is null").select("n", "first", "prints", "doc", "twin", "begin", "known").mapInArrow(
        spread, "doc long, twin int, begin long, known int, first int, print long")
    repeated = windows.groupBy("begin", "print").count().where("count > 1").select("begin", "print")
    return found.unionByName(windows.where("known = 0").join(repeated, ["begin", "print"]).select(
        "doc", "twin", "first", (F.col("first") + LENGTH).alias("last")))


def drop_repeated_text(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and ``kept`` (binary) in place of ``text``.

    A byte goes if a string of 200 bytes that covers it also starts anywhere else, in any document or the
    same one. Matches never reach over the end of a document. ``n_spans`` counts the removed stretches.

    Null texts are empty. Repeated rows repeat each other's text, so of 200 bytes or more nothing is left.
    Rows without a ``doc_id`` are treated alike. Other columns stay, unless they have a result's name. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "repeated-text")
    # Documents are named by id and text, as an id may be given twice.
    key = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.hash("text").alias("twin")]
    texts = docs.select(*key, "text").where(F.octet_length("text") >= LENGTH)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    level = stored(batch_arrays(texts, max(32, size // ROUTE_BYTES)), f"{folder}/level-0")
    marks = level.where("doc is not null").select("doc", "twin", "first", "last")
    step, batches = 0, level.select("batch").distinct().count()
    while batches > 1:
        # Batches are numbered by task and place; ranks would need one more pass, so they are spread by hash.
        batches, step = -(-batches // FAN_IN), step + 1
        level = level.withColumn("batch", F.pmod(F.xxhash64("batch"), F.lit(batches)))
        level = stored(next_level(level, batches == 1), f"{folder}/level-{step}")
        marks = marks.unionByName(level.where("doc is not null").select("doc", "twin", "first", "last"))
    ends = stored(passage_ends(level), f"{folder}/ends")
    marks = marks.unionByName(repeated_windows(texts, ends, max(32, ends.count() // ENDS_PER_ROUTE), crowd))
    marks = stored(marks.groupBy("doc", "twin").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("marks")), f"{folder}/marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, ranges in zip(*(c.to_pylist() for c in batch.columns[-2:])):
                data, parts, end, count = zstandard.decompress(text), [], 0, 0
                for r in ranges or ():
                    if r["first"] > end or not count:
                        parts.append(data[end : r["first"]])
                        count += 1
                    end = max(end, r["last"])
                parts.append(data[end:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                spans.append(count)
            n_bytes = [len(k) + r for k, r in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names)

    others = [c for c in docs.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    names = [*others, "n_bytes", "n_removed", "n_spans", "kept"]
    zero = F.lit(0).cast("long")
    schema = docs.select(*others, zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.lit(b"").alias("kept")).schema
    named = zipped(docs.select(F.struct(*others).alias("row"), *key, "text")).join(marks, ["doc", "twin"], "left")
    return named.select(*(F.col(f"row.`{c}`").alias(c) for c in others), "text", "marks").mapInArrow(cut, schema)


def repeated_text_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, and a digest of what stays."""
    return drop_repeated_text(documents_table(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
