"""Mines collocations: phrases of two or three words that occur together far more often than apart.

Every word of the corpus starts a suffix, which is looked at to a depth of three words. Suffixes are routed
by their two leading words, so that one task sees all that begin alike, and sorted there by multikey
quicksort: a pivot word splits them three ways, and the equal part goes on with the next word. The size of
an equal part is the count of its phrase; parts that are too small for a phrase to count are abandoned.
Equal suffixes are counted together before they are shuffled, so a very common phrase is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table, shared_folder, stored
from voxelframe.llm.text import Words, mix, text_slices

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
DEPTH = 3
#: Stands for the missing word after the end of a piece.
NO_WORD = np.uint64(0)
#: Suffixes that a task sorts and counts before it passes them on.
GATHERED = 1 << 21
#: Words whose counts a task keeps before it passes them on.
KNOWN_WORDS = 500_000
#: Text that one route should cover; its suffixes are sorted in memory.
ROUTE_BYTES = 1 << 24
#: Below this size, parts are sorted outright.
SMALL_PART = 1 << 13

PHRASES = "lang string, first long, second long, third long, a long"


def suffixes_of(texts: list[bytes]) -> tuple[np.ndarray, Words, np.ndarray]:
    """Word hashes, one row of ``DEPTH`` per word; the words; and the text number of each word."""
    words = Words(texts, lower=True, spaces=b" \t" + PIECE_ENDS)
    hashes = np.maximum(words.hashes(), np.uint64(1))
    piece = np.cumsum(np.isin(np.arange(256), list(PIECE_ENDS))[words.data])[words.starts]
    rows = np.full((len(hashes), DEPTH), NO_WORD)
    for k in range(DEPTH):
        rows[: len(hashes) - k, k] = np.where(piece[k:] == piece[: len(piece) - k], hashes[k:], NO_WORD)
    return rows, words, np.repeat(np.arange(len(texts)), np.diff(words.first))


def counted(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows and the sum of their counts."""
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    begin = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1))))[: len(rows)]
    return rows[begin], np.add.reduceat(counts, begin) if len(rows) else counts


def frequent_phrases(suffixes: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of two words or more that ``least`` suffixes or more begin with, and their counts.

    Multikey quicksort of pointers to ``suffixes``; a phrase shorter than a suffix is filled up with ``NO_WORD``.
    """
    phrases, totals = [np.zeros((0, suffixes.shape[1]), dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        part, depth = parts.pop()
        if counts[part].sum() < least:
            continue
        if len(part) <= SMALL_PART:
            for length in range(max(2, depth + 1), suffixes.shape[1] + 1):
                whole = part[suffixes[part, length - 1] != NO_WORD]
                rows = suffixes[whole]
                rows[:, length:] = NO_WORD
                rows, total = counted(rows, counts[whole])
                phrases.append(rows[total >= least])
                totals.append(total[total >= least])
            continue
        word = suffixes[part, depth]
        pivot = word[len(word) // 2]
        parts += [(part[word < pivot], depth), (part[word > pivot], depth)]
        equal = part[word == pivot]
        if pivot == NO_WORD or counts[equal].sum() < least:
            continue
        if depth > 0:
            phrase = suffixes[equal[:1]]
            phrase[:, depth + 1 :] = NO_WORD
            phrases.append(phrase)
            totals.append(counts[equal].sum(keepdims=True))
        if depth + 1 < suffixes.shape[1]:
            parts.append((equal, depth + 1))
    return np.concatenate(phrases), np.concatenate(totals)


def _packed(rows: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Suffixes as numbers into a list of their distinct words, the list, and the counts."""
    words, numbers = np.unique(rows, return_inverse=True)
    columns = numbers.reshape(rows.shape).T.astype(np.uint16 if len(words) <= 1 << 16 else np.uint32)
    return [zstandard.compress(values.tobytes(), 3) for values in (words, columns, counts.astype(np.uint32))]


def _unpacked(words: bytes, columns: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    words, counts = (np.frombuffer(zstandard.decompress(data), dtype=kind) for data, kind in ((words, np.uint64), (counts, np.uint32)))
    numbers = np.frombuffer(zstandard.decompress(columns), dtype=np.uint16 if len(words) <= 1 << 16 else np.uint32)
    return words[numbers.reshape(DEPTH, -1).T], counts.astype(np.int64)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, Words, np.ndarray]]:
    """Suffixes of batches (lang, text) per slice and language, with the slice's words and the numbers of theirs."""
    for batch in batches:
        for part, texts in text_slices(batch):
            langs = np.array(part.column(0).to_pylist(), dtype=object)
            suffixes, words, text = suffixes_of(texts)
            for lang in dict.fromkeys(langs):
                of_lang = np.flatnonzero((langs == lang)[text])
                yield lang, suffixes[of_lang], words, of_lang


def routed_suffixes(docs: DataFrame, routes: int) -> DataFrame:
    """Counted suffixes per language and route."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, parts in waiting.items():
                rows = np.concatenate(parts)
                rows, counts = counted(rows, np.ones(len(rows), dtype=np.int64))
                way = (mix(rows[:, 0] * np.uint64(0xD6E8FEB86659FD93) + rows[:, 1]) % np.uint64(routes)).astype(np.int32)
                order = np.argsort(way, kind="stable")
                ways, begin = np.unique(way[order], return_index=True)
                blobs = [_packed(rows[part], counts[part]) for part in np.split(order, begin[1:])] if len(rows) else []
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ways), pa.string()), pa.array(ways), pa.array(blobs, pa.list_(pa.binary()))],
                                                 ["lang", "route", "suffixes"])
            waiting.clear()

        for lang, suffixes, _, _ in by_language(batches):
            waiting.setdefault(lang, []).append(suffixes)
            if sum(len(rows) for parts in waiting.values() for rows in parts) >= GATHERED:
                yield from passed_on()
        yield from passed_on()

    return docs.mapInArrow(route, "lang string, route int, suffixes array<binary>")


def counted_words(docs: DataFrame) -> DataFrame:
    """Every word of each language with its hash and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, int], list] = {}

        def passed_on() -> pa.RecordBatch:
            langs, ids = zip(*known) if known else ((), ())
            words, n = zip(*known.values()) if known else ((), ())
            known.clear()
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(ids, pa.int64()), pa.array(words, pa.string()),
                                               pa.array(n, pa.int64())], ["lang", "word_id", "word", "f"])

        for lang, suffixes, words, numbers in by_language(batches):
            ids, first, n = np.unique(suffixes[:, 0], return_index=True, return_counts=True)
            data = words.data.tobytes()
            for word_id, k, times in zip(ids.view(np.int64).tolist(), numbers[first].tolist(), n.tolist()):
                if (lang, word_id) in known:
                    known[lang, word_id][1] += times
                else:
                    known[lang, word_id] = [data[words.starts[k] : words.ends[k]].decode(), times]
            if len(known) >= KNOWN_WORDS:
                yield passed_on()
        yield passed_on()

    words = docs.mapInArrow(count, "lang string, word_id long, word string, f long")
    return words.groupBy("lang", "word_id").agg(F.min("word").alias("word"), F.sum("f").alias("f"))


def sort_routes(routed: DataFrame, least: int) -> DataFrame:
    """All phrases of two words or more with their counts ``a``, from ``least`` on."""

    def sort(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        suffixes, counts = zip(*(_unpacked(*data) for data in rows.column("suffixes").to_pylist()))
        phrases, totals = frequent_phrases(np.concatenate(suffixes), np.concatenate(counts), least)
        return pa.table([pa.array([key[0].as_py()] * len(totals), pa.string()), *(pa.array(p.view(np.int64)) for p in phrases.T.copy()),
                         pa.array(totals)], ["lang", "first", "second", "third", "a"])

    return routed.groupBy("lang", "route").applyInArrow(sort, PHRASES)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), in decimals of 38 digits: exact for counts up to 10^15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", (F.lit(1_000_000).cast("decimal(7,0)") * a * a), (left * right))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, percent: int = 50) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends, and those into words at
    blanks and tabs. A phrase of two or three words counts if it occurs ``a >= least`` times. It is cut
    where floor(1,000,000 a a / (l r)) is smallest (the first of equal cuts), ``l`` and ``r`` being how
    often its two parts occur; that is its score. ``n`` counts all words of the language. Phrases that lie
    in a longer one with at least ``percent`` % of their occurrences are dropped. Equal scores rank by
    ``a``, then by the phrase's bytes.

    Null texts hold no words; a null language is ``und``. Repeated rows count each time. An empty table
    gives an empty result. Words are told apart by 64-bit hashes.
    """
    folder = shared_folder(docs.sparkSession, "collocations")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases = stored(sort_routes(routed_suffixes(texts, max(16, size // ROUTE_BYTES)), least), f"{folder}/phrases")
    words = stored(counted_words(texts), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))

    common = words.where(F.col("f") >= least)
    found = phrases
    for place in ("first", "second", "third"):
        found = found.join(common.select("lang", F.col("word_id").alias(place), F.col("word").alias(f"{place}_word"),
                                         F.col("f").alias(f"{place}_f")), ["lang", place], "left")
    pairs = phrases.where("third = 0")
    found = (found.join(pairs.select("lang", "first", "second", F.col("a").alias("front")), ["lang", "first", "second"], "left")
             .join(pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("back")),
                   ["lang", "second", "third"], "left"))
    short = F.col("third") == 0
    cuts = [F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
            for k, left, right in ((1, F.col("first_f"), F.when(short, F.col("second_f")).otherwise(F.col("back"))),
                                   (2, F.col("front"), F.col("third_f")))]
    found = found.withColumn("cut", F.when(short, cuts[0]).otherwise(F.least(*cuts)))

    triples = phrases.where("third != 0")
    longer = (triples.select("lang", "first", "second", "a")
              .unionByName(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a"))
              .groupBy("lang", "first", "second").agg(F.max("a").alias("longest")).withColumn("third", F.lit(0).cast("long")))
    kept = found.join(longer, ["lang", "first", "second", "third"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < percent * F.col("a")))
    phrase = F.concat_ws(" ", "first_word", "second_word", "third_word")
    listed = kept.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of every language in the documents."""
    return collocations(documents_table(spark, folder))
