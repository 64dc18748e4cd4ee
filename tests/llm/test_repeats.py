"""Collocations, repeated passages, vector codes and groups of edited copies, against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from voxelframe.llm import collocations as co
from voxelframe.llm.repeated_text import drop_repeated_text
from voxelframe.llm.vector_codes import compress_vectors

SCHEMA = "doc_id long, text string, lang string, n string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"word{i}" for i in range(40)] + ["Straße", "Über", "ÀB"]
    prose = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(150)) for _ in range(12)]
    shared = "This passage has more than two hundred bytes, so that it counts as repeated wherever else it starts. " * 3
    return [None, "", " \t\n", "one", "x" * 199, "x" * 700, *prose, prose[0], prose[1] + "tail", "head" + prose[1], shared,
            f"before {shared[:230]} after", f"é{shared[30:260]}é", "ab" * 400, "on and on " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", "kept") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[8], (9, "another text under the same id", "und", None), (None, "no id", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_collocations_equal_counting_every_phrase(docs, empty):
    counts, n = defaultdict(Counter), Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, count in counts.items():
        rows = []
        for phrase, a in count.items():
            longer = [b for p, b in count.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and b >= 4]
            if len(phrase) == 1 or a < 4 or any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        want += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:50], start=1)]
    assert sorted(tuple(r) for r in co.collocations(docs, least=4, top=50).collect()) == sorted(want)
    assert co.collocations(empty).count() == 0


def test_quicksort_counts_beginnings_however_it_splits(monkeypatch):
    rng = np.random.default_rng(4)
    suffixes = rng.integers(0, 6, (3000, 3)).astype(np.uint64)
    suffixes[suffixes[:, 1] == 0, 2] = 0
    suffixes[:, 0] += np.uint64(1)
    times = rng.integers(1, 4, 3000)
    want = Counter()
    for row, k in zip(suffixes.tolist(), times.tolist()):
        want.update({(row[0], row[1], 0): k} if row[1] else {})
        want.update({tuple(row): k} if row[2] else {})
    for small in (0, 10, 1 << 13):
        monkeypatch.setattr(co, "SMALL_PART", small)
        phrases, totals = co.frequent_phrases(suffixes, times, 20)
        assert dict(zip(map(tuple, phrases.tolist()), totals.tolist())) == {p: k for p, k in want.items() if k >= 20}


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeated_passages_go_byte_by_byte(docs, empty, crowd):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 200, dtype=bool)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        gone = gone[: len(text)]
        kept = bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
        want.append((doc_id or -1, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    got = drop_repeated_text(docs, crowd=crowd)
    assert got.columns == ["doc_id", "lang", "n", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == sorted(want)
    assert drop_repeated_text(empty).count() == 0


def test_codes_name_the_nearest_entries(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 10)), 2)
    vectors[50:150] = vectors[0]
    odd = [None, [], [float("nan")] * 10, [1.0] * 9, [None] + [1.0] * 9, [float("inf")] * 10]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame([*rows, rows[7]], "id long, vector array<double>, code string")
    codes, books = compress_vectors(table, entries=8, n_parts=4, rounds=3)
    kept = np.concatenate([vectors, vectors[7:8]])
    whole = np.pad(np.floor(kept * 1024).astype(int), ((0, 0), (0, 2))).reshape(-1, 4, 3)
    code, error = [], 0
    for p in range(4):
        book = whole[:8, p].copy()
        for _ in range(3):
            near = ((whole[:, p, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for k in set(near):
                book[k] = whole[near == k, p].sum(axis=0) // (near == k).sum()
        distance = ((whole[:, p, None] - book) ** 2).sum(axis=2)
        code.append(distance.argmin(axis=1))
        error = error + distance.min(axis=1)
        assert (books[p] == book).all()
    want = [(i, bytes(c.astype(np.uint8).tolist()).hex(), int(e)) for i, c, e in zip([*range(300), 7], np.stack(code, axis=1), error)]
    assert sorted(tuple(r) for r in codes.select("id", "code", "error").collect()) == sorted(want)
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_pipeline_drops_duplicates_by_row(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(1, a), (5, a), (5, b), (7, "alone"), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "length(text) n_chars")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("text").collect()
    assert sorted(r.text for r in left) == sorted([a, b, "alone"])
