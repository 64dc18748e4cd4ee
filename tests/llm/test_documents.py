"""Text operators against brute force, on small tables with nulls, repeats, ties and odd texts.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voxelframe.llm import phrase_index
from voxelframe.llm.chat_format import canonical_turns, chat_round_trip, format_chat, read_chat
from voxelframe.llm.line_dedup import PerfectHash, drop_repeated_lines
from voxelframe.llm.near_duplicates import distinct_shingles, list_names, near_duplicate_groups
from voxelframe.llm.outlier_rules import judge_quality
from voxelframe.llm.packing import pack_documents
from voxelframe.llm.phrase_index import build_index, contamination, phrase_starts
from voxelframe.llm.quality_attention import score_quality, train
from voxelframe.llm.secret_ledger import RULES, Rule, scan_versions
from voxelframe.llm.storage import stored
from voxelframe.llm.toxicity_compression import score_toxicity
from voxelframe.llm.toxicity_compression import train as train_toxicity
from voxelframe.llm.unigram_counts import count_tokens, zipf_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
PROSE = [" ".join(f"w{(i * 7 + j * j) % 97}" for j in range(120)) for i in range(12)]
SHARED = "This line of more than forty characters is in many documents."
TEXTS = [None, "", "  \n\t ", "one", "Ünïcode Straße\x00 ok", f"{SHARED}\nown text", f" {SHARED.upper()} \n{SHARED}", SHARED, f"x\n{SHARED}",
         f"{SHARED}\n\n", *PROSE, PROSE[0], PROSE[0].upper(), PROSE[1].replace("w5 ", "other ", 1), "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "a" if i % 3 else None, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, PROSE[2], None, None, None), (5, TEXTS[5], "en", "a", "kept")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(len(keys)))


def test_repeated_lines_stay_in_one_document(docs, empty):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    held, keeper = Counter(), {}
    for doc_id, text in rows:
        for k in {k for k in map(key, text.split("\n")) if len(k) >= 40}:
            held[k] += 1
            keeper[k] = max(keeper.get(k, -1), -1 if doc_id is None else doc_id)
    expected = sorted((str(i), "\n".join(x for x in t.split("\n") if held[key(x)] < 5 or keeper[key(x)] == (-1 if i is None else i)))
                      for i, t in rows)
    assert sorted((str(r.doc_id), r.text) for r in drop_repeated_lines(docs).collect()) == expected
    assert drop_repeated_lines(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").encode().lower().decode())
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs, percent=85).collect()
    assert len(found) == docs.count()
    assert all(r.component_id == group[r.doc_id] and r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)
    assert near_duplicate_groups(empty).count() == 0


def test_long_texts_share_a_list_with_their_shortened_copies():
    texts = [" ".join(f"w{i}x{j}" for j in range(n)).encode() for i in range(300) for n in (1000, 804)]
    owner, values = distinct_shingles(texts, 5)
    names = list_names(np.searchsorted(owner, np.arange(len(texts) + 1)), values)
    assert (names[::2] == names[1::2]).any(axis=1).all()


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    text = [f"w{j}" for j in range(404)]
    rows = [(1, " ".join(text), "en", "a", 1), (2, " ".join(text[:332]), "en", "a", 1), (3, " ".join(text[:200]), "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_packed_pieces_restore_every_document(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), pack_documents(docs, path).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(x.length for x in sequences[p.sequence_id]) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
        whole[p.doc_id].append((p.start, p.ids))
    for r in docs.where("doc_id is not null and doc_id != 5").collect():
        ids = np.frombuffer(b"".join(x for _, x in sorted(whole[r.doc_id])), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    assert all(sum(x.length for x in s) <= s[0].context <= 2048 for s in sequences.values())
    assert pack_documents(empty, path).count() == 0


def test_contamination_matches_brute_force(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(PROSE[3].split()[10:40])), (2, "Straße"), (3, None), (4, "own text"), (10, PROSE[3])], "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())

    windows = defaultdict(set)
    for i in items.collect():
        w = split(i.text)
        for k in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[k : k + 13])].add(str(i.item_id))
    for r in contamination(docs, items).collect():
        w, hit, ids = split(r.text), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= own
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(ids))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert contamination(empty, items).count() == 0
    assert not contamination(docs, items.limit(0)).where("contaminated").count()


def test_texts_without_candidates_are_left_out_before_the_shuffle(spark, tmp_path, monkeypatch):
    plans, setting = {}, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(setting)

    def planned(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, path)

    items = spark.createDataFrame([(1, PROSE[3])], "item_id long, text string")
    rows = [(None, PROSE[3]), (None, None), (5, PROSE[3]), (5, PROSE[3]), (5, "other text"), (5, None), (6, ""), (7, PROSE[0])]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/docs")
    monkeypatch.setattr(phrase_index, "stored", planned)
    found = contamination(docs, items).collect()
    assert "might_contain" in plans["matched"] and spark.conf.get(setting) == before
    assert Counter((r.doc_id, r.text, r.n_hit) for r in found) == Counter((key, text, 120 * (text == PROSE[3])) for key, text in rows)


def test_proximity_finds_words_that_are_apart(spark, tmp_path):
    docs = spark.createDataFrame([(1, "alpha x beta"), (2, "alpha beta"), (3, "alpha x x x x x beta")], "key long, text string")
    wanted = spark.createDataFrame([(7, ["alpha", "beta"])], "phrase_id long, phrase array<string>")
    index = build_index(docs, f"{tmp_path}/index")
    assert {r.key for r in phrase_starts(index, wanted, f"{tmp_path}/exact").collect()} == {2}
    assert {r.key for r in phrase_starts(index, wanted, f"{tmp_path}/near", slack=2).collect()} == {1, 2}


def test_overlapping_phrases_share_a_lookup(spark, tmp_path):
    text = "a a b rare word a b a b a".split()
    docs = spark.createDataFrame([(1, " ".join(text)), (1, " ".join(text)), (2, " ".join(text[3:])), (3, None)], "key long, text string")
    docs = docs.union(spark.createDataFrame([(9, "a b " * 20)], "key long, text string"))
    wanted = spark.createDataFrame([(i, text[i : i + 5]) for i in range(4)], "phrase_id long, phrase array<string>")
    index = build_index(docs, f"{tmp_path}/index")
    for slack in (0, 1):
        starts = {(r.key, r.phrase_id, r.start) for r in phrase_starts(index, wanted, f"{tmp_path}/{slack}", slack).collect()}
        assert starts == {(1, i, i) for i in range(4)} | {(2, i, i - 3) for i in range(3 - slack, 4)}
        # "rare" and "word" are the rarest words of all four phrases.
        assert spark.read.parquet(f"{tmp_path}/{slack}/anchors").count() == 2


def test_token_counts_match_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = zipf_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    for r in count_tokens(docs, vocabulary).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "").ids), r.doc_id
    assert count_tokens(empty, vocabulary).count() == 0


def test_chat_layouts_share_one_format(spark):
    nested = "struct<role:string,content:string>"
    rows = spark.createDataFrame(
        [(1, [("user", "a\\</s>"), ("assistant", "[INST] b")], None, None, "x"), (2, None, "q <|turn|>", None, "x"), (3, None, "q", "r\n<|end|>", "x")],
        f"id int, messages array<{nested}>, prompt string, completion string, extra string")
    out = {r.id: r for r in read_chat(format_chat(canonical_turns(rows))).collect()}
    assert out[2].turns is None
    assert [tuple(t) for t in out[1].read_turns] == [("user", "a\\</s>"), ("assistant", "[INST] b")] and out[1].loss_text == "[INST] b"
    assert [tuple(t) for t in out[3].read_turns] == [("user", "q"), ("assistant", "r\n<|end|>")] and out[3].loss_text == "r\n<|end|>"


def test_chat_round_trip_handles_nulls(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (None, None, None, "c")], "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat_round_trip(turns).collect()}
    assert out[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb\n").hexdigest() and out[1].loss_chars == 1
    assert out[None].n_turns == 1 and chat_round_trip(turns.limit(0)).count() == 0


def test_secrets_are_scanned_once_per_content(spark):
    key = "AKIA" + "Q7" * 8
    rows = [("a", f"é {key} token=short Password: 'abcdefgh1' "), ("b", f"é {key} token=short Password: 'abcdefgh1' "), ("c", None), (None, f"{'0af' * 12}")]
    versions = spark.createDataFrame([*rows, rows[0]], "path string, content string")
    found, ledger = scan_versions(versions)
    spans = {r.path: [(s.kind, s.start, s.end) for s in r.spans or []] for r in found.collect()}
    text = rows[0][1]
    assert spans["a"] == spans["b"] == [("access", 2, 2 + len(key)), ("assign", text.index("Password"), text.index("1'") + 1)]
    assert spans["c"] == [] and spans[None] == [("hex", 0, 36)] and found.count() == 5
    assert ledger.count() == 3 * len(RULES)
    again, more = scan_versions(versions.union(spark.createDataFrame([("d", key)], versions.schema)), ledger, (*RULES[:2], Rule("hex", "[0-9a-f]{40,}", version=2)))
    assert {(r.kind, r.version) for r in more.collect()} == {("assign", 1), ("access", 1), ("hex", 2)} and more.count() == 3 + 3
    assert {r.path: len(r.spans or []) for r in again.collect()} == {"a": 2, "b": 2, "c": 0, None: 0, "d": 1}


def test_logins_in_addresses_may_be_long_or_lack_a_user(spark):
    # Made-up credentials.
    texts = [f"see https://bot:{'aB3.' * 100}@host/x", "redis://:hunter@host", "https://host:80/a@b", "http://me@host"]
    found, _ = scan_versions(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, content string"))
    spans = {r.path: [(s.start, s.end) for s in r.spans or [] if s.kind == "url_login"] for r in found.collect()}
    assert spans == {"0": [(4, texts[0].index("@") + 1)], "1": [(0, 16)], "2": [], "3": []}


def test_rules_count_words_and_reject_outliers(spark, docs, empty):
    for r in judge_quality(docs).collect():
        assert r.kept is not None and (r.n_words >= 50 or r.base_failed)
    clean = [(i, " ".join(f"word{(i * j) % 89}x" for j in range(1, 80)), "en", "a", None) for i in range(60)]
    poor = (99, " ".join(f"### {i} $$$%%%" for i in range(80)), "en", "a", None)
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame([*clean, poor], SCHEMA)).collect()}
    assert not kept.pop(99) and sum(kept.values()) >= 58
    assert judge_quality(empty).count() == 0


def test_usual_spread_decides_what_is_an_outlier(spark):
    def text(i, share):
        return " ".join(f"word{100 + (i + j * j) % 887}x" + " |" * ((i + j) % 100 < share) for j in range(1, 200))

    # Bars after a third of the words: never seen among plain texts, usual among tables.
    rows = [(i, text(i, 0), "en", "plain", None) for i in range(1, 80)] + [(i, text(i, 25 + i % 12), "de", "tables", None) for i in range(101, 180)]
    rows += [(200, text(200, 30), "en", "plain", None), (201, text(200, 30), "de", "tables", None)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(200) and kept.pop(201) and sum(kept.values()) >= 150


def test_quality_is_learned_from_one_poor_passage(docs, empty):
    good = [" ".join(f"word{(i * j) % 83}" for j in range(200)) for i in range(1, 81)]
    poor = [g + " " + "BUY!! NOW!! " * 40 for g in good]
    model = train(good[::2] + poor[::2], [1] * 40 + [0] * 40, epochs=40)
    assert (model.scores([t.encode() for t in good[1::2]]) > 0.5).mean() > 0.9
    assert (model.scores([t.encode() for t in poor[1::2]]) < 0.5).mean() > 0.9
    assert all(0 <= r.quality_score <= 1 for r in score_quality(docs, model).collect()) and score_quality(empty, model).count() == 0
    assert set(train([], []).scores([b"", b"a b"])) == {0.5}


def test_corpus_drops_what_the_classifier_takes_for_poor(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, "text", "en", "a", i) for i in (29, 40, 49, 50, 90)], "doc_id long, text string, lang string, source string, n_chars long")
    monkeypatch.setattr(corpus_pipeline, "train_on_documents", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda docs, model: docs.withColumn("quality_score", F.col("n_chars") / 100))
    assert {r.doc_id for r in corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).collect()} == {50, 90}


def test_toxicity_is_learned_by_dictionary(docs, empty):
    plain = [" ".join(f"{a}{'aeiou'[(i + j) % 5]}{a}el" for j, a in enumerate("bcdfghjklmnp" * 4)) + f" nr{i}" for i in range(1, 121)]
    toxic = [p + " you grumblewort nincompoop" + p[:40] for p in plain]
    model = train_toxicity(plain[::2] + toxic[::2], [0] * 60 + [1] * 60)
    assert np.mean([model.score(t) >= 0.5 for t in toxic[1::2]]) > 0.9 and np.mean([model.score(t) < 0.5 for t in plain[1::2]]) > 0.9
    assert all(0 <= r.toxicity_score <= 1 for r in score_toxicity(docs, model).collect()) and score_toxicity(empty, model).count() == 0
    assert train_toxicity([], []).score("any text") < 0.5
