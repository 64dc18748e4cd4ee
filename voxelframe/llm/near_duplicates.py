"""Groups near-duplicate documents by sketches of their word shingles.

Every shingle has one hash value. The 64 smallest values of a document are its sketch. Six values at a
time, picked from all by 40 fixed rules, name the inverted lists that the document is in. A pick agrees
as often as two sets overlap, so those that overlap by 80 % or more meet in at least one list but for a
few in a million, while those that share no more than a passage hardly ever meet. Within a list, documents
are compared with a hub, not with each other: first an estimate from the union of both sketches, then the
exact overlap of the full shingle sets.

Members of a list that the hub doesn't connect are described by what they lack and add compared with it,
and those of one hub are compared with each other by these differences. Where a hub has too many members for
that, each one enters new, finer lists named by some of its own differences, as two of them can only be linked
if they share a good part of these, and a hub of each list is compared in turn. This goes on until every pair that
could still join two groups has met. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table, shared_folder, stored
from voxelframe.llm.text import Words, mix, shingle_hashes, text_slices

SKETCHED = 64
LISTS, VALUES_PER_LIST = 40, 6
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)
#: How far below the threshold an estimate may lie: five standard errors of 64 values at 80 %.
ESTIMATE_MARGIN = 0.25
#: So many nodes, with so many differences to their hub in all, are compared with each other in one task.
MOST_MEMBERS, MOST_DIFFERENCES = 4096, 1 << 21


def distinct_shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of all distinct shingles, sorted by both."""
    words = Words(texts, lower=True)
    hashes, first = words.hashes(), words.first
    parts = [shingle_hashes(hashes[a:b], size) for a, b in zip(first, first[1:])]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    values = np.concatenate(parts) if parts else hashes
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], values[new]


def sketches(begin: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The ``SKETCHED`` smallest values of each text, one row each; missing ones are ``NOTHING``."""
    place = begin[:-1, None] + np.arange(SKETCHED)
    return np.where(place < begin[1:, None], np.append(values, NOTHING)[np.minimum(place, len(values))], NOTHING)


def list_names(begin: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The lists of each text that has values, one row each.

    A rule multiplies all values by an odd number, which puts them in another order, and picks the
    smallest; six picks make a name.
    """
    start = begin[:-1][np.diff(begin) > 0]
    names = np.zeros((len(start), LISTS), dtype=np.uint64)
    for number in range(LISTS if len(start) else 0):
        name = np.full(len(start), number, dtype=np.uint64)
        for pick in range(VALUES_PER_LIST):
            rule = mix(np.array([number * VALUES_PER_LIST + pick + 1], dtype=np.uint64)) | np.uint64(1)
            name = mix(name * np.uint64(0xD6E8FEB86659FD93) + np.minimum.reduceat(values * rule, start))
        names[:, number] = name
    return names


def estimated_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per pair, the share of the union's sketch that lies in both sets."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = np.zeros(both.shape, dtype=bool)
    again[:, 1:] = both[:, 1:] == both[:, :-1]
    union = ~again & (both != NOTHING) & (np.cumsum(~again, axis=1) <= SKETCHED)
    shared = union[:, :-1] & again[:, 1:]
    return shared.sum(axis=1) / np.maximum(1, union.sum(axis=1))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: the number of distinct shingles, a 128-bit name of the set, its sketch and its lists."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                owner, values = distinct_shingles(texts, size)
                begin = np.searchsorted(owner, np.arange(len(texts) + 1))
                names = []
                for salt in (1, 2):
                    total = np.zeros(len(values) + 1, dtype=np.uint64)
                    np.cumsum(mix(values + np.uint64(salt)), out=total[1:])
                    names.append(total[begin[1:]] - total[begin[:-1]])
                offsets = np.concatenate(([0], np.cumsum(np.where(np.diff(begin) > 0, LISTS, 0))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(begin)), _longs(names[0]), _longs(names[1]),
                     pa.array([s.tobytes() for s in sketches(begin, values)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _longs(list_names(begin, values).ravel()))],
                    ["doc_id", "n_shingles", "name_a", "name_b", "sketch", "lists"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, name_a long, name_b long, sketch binary, lists array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row, ``doc_id`` and all its distinct shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                owner, values = distinct_shingles(texts, size)
                begin = np.searchsorted(owner, np.arange(len(texts) + 1))
                sets = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), _longs(values))
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def likely_pairs(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b, sketch_a, sketch_b) whose estimated overlap reaches ``least``."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint64).reshape(-1, SKETCHED)
                        for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array(estimated_overlap(a, b) >= least))

    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a long, b long")


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) of an edge table (a, b); a component is named by its smallest node.

    Each step points the larger neighbours of a node, then the smaller ones, to its smallest
    neighbour, until every node points to the smallest of its component. Neighbours are never
    gathered: each step is a minimum per node, joined back.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in count():
        edges = stored(edges, f"{folder}/edges-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        far = far.where("a != b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = near.unionByName(least.withColumnRenamed("low", "b")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def neighbour_groups(links: DataFrame) -> DataFrame:
    """(node, component) of linked nodes, where nodes of one component are connected, though not all connected ones share it.

    A node gets the smallest name within two links, so a hub and the nodes linked with it mostly agree.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(least.withColumnRenamed("a", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("component"))


def differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (hub, node) with the size of the hub's set, what the node lacks of it (``gone``) and what it adds."""
    for side in ("hub", "node"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.select("hub", "node", F.size("set_hub").alias("size"), F.array_except("set_hub", "set_node").alias("gone"),
                        F.array_except("set_node", "set_hub").alias("added"))


def rebased(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``differences`` of pairs (base, hub, node), from what is known of both compared with their base."""
    of_hub = known.select(F.col("hub").alias("base"), F.col("node").alias("hub"), "size", F.col("gone").alias("hub_gone"),
                          F.col("added").alias("hub_added"))
    of_node = known.select(F.col("hub").alias("base"), "node", "gone", "added")
    return pairs.join(of_hub, ["base", "hub"]).join(of_node, ["base", "node"]).select(
        "hub", "node", (F.col("size") - F.size("hub_gone") + F.size("hub_added")).alias("size"),
        F.concat(F.array_except("gone", "hub_gone"), F.array_except("hub_added", "added")).alias("gone"),
        F.concat(F.array_except("hub_gone", "gone"), F.array_except("added", "hub_added")).alias("added"),
    ).dropDuplicates(["hub", "node"])


def open_hubs(known: DataFrame, groups: DataFrame) -> DataFrame:
    """Hubs whose nodes lie in more than one group, and whether these are ``few`` enough for one task."""
    placed = known.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    few = (F.count("*") <= MOST_MEMBERS) & (F.sum(F.size("gone") + F.size("added")) <= MOST_DIFFERENCES)
    return placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"), few.alias("few")).where(
        "low < high").select("hub", "few")


def links_among(lacking: np.ndarray, sizes: np.ndarray, owner: np.ndarray, values: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that join all groups of nodes which links connect, from the nodes' differences to one set.

    ``lacking`` holds how many values of that set each node lacks less half of the set's size, ``sizes`` how many it has itself.
    """
    _, value, holders = np.unique(values, return_inverse=True, return_counts=True)
    by_value, by_owner = owner[np.argsort(value, kind="stable")], value[np.argsort(owner, kind="stable")]
    first, begin = np.cumsum(holders) - holders, np.searchsorted(np.sort(owner), np.arange(len(sizes) + 1))
    _, group, members = np.unique(group, return_inverse=True, return_counts=True)
    found = []
    # Two nodes of different groups aren't both in the largest one, whose nodes needn't look for others.
    for i in np.flatnonzero(group != members.argmax()):
        held = by_owner[begin[i] : begin[i + 1]]
        held = held[holders[held] > 1]
        count_each = holders[held]
        place = np.repeat(first[held] - np.cumsum(count_each) + count_each, count_each) + np.arange(count_each.sum())
        both = np.bincount(by_value[place], minlength=len(sizes)) - lacking - lacking[i]
        near = np.flatnonzero(((100 + percent) * both >= percent * (sizes + sizes[i])) & (group != group[i]))
        for j in near[np.unique(group[near], return_index=True)[1]]:
            found.append((i, j))
            group[group == group[j]] = group[i]
    return found


def member_links(known: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes of one hub that join their groups, from their ``differences`` to it."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, group, size, gone, added = (table.column(c).to_numpy() for c in ("node", "component", "size", "n_gone", "n_added"))
        differences = table.column("differences").combine_chunks()
        owner, values = np.repeat(np.arange(len(node)), gone + added), differences.flatten().to_numpy()
        found = np.array(links_among(gone - size / 2, size - gone + added, owner, values, group, percent), dtype=np.int64).reshape(-1, 2)
        a, b = node[found[:, 0]], node[found[:, 1]]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    nodes = known.join(groups, "node", "left").select(
        "hub", "node", F.coalesce("component", "node").alias("component"), F.col("size").cast("long").alias("size"),
        F.size("gone").cast("long").alias("n_gone"), F.size("added").cast("long").alias("n_added"), F.concat("gone", "added").alias("differences"))
    return nodes.groupBy("hub").applyInArrow(compare, "a long, b long")


def next_pairs(known: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (base, hub, node) to compare next, from ``differences`` to the last hubs and groups (node, component).

    Let n be the size of a hub's set, and 100 gone + percent added a node's weight. The hub is linked with
    nodes of weight (100 - percent) n at most, and two nodes are linked if their weights add up to no more than
    that and (100 + percent) times the number of differences they share. All differences of a hub are put in one
    order, the rarest first. Where two nodes share their first difference, each can share no more than what
    follows it; the weight that this leaves for the partner is the ``reach`` of the node there. Only
    nodes within each other's reach go on, which are few unless they are copies of one another.
    """
    weight = 100 * F.size("gone") + percent * F.size("added")
    limit = (100 - percent) * F.col("size")
    nodes = known.join(groups, "node", "left").select(
        F.col("hub").alias("base"), "node", F.coalesce("component", "node").alias("component"), weight.alias("weight"), limit.alias("limit"),
        F.concat("added", "gone").alias("differences"))
    open_bases = nodes.groupBy("base").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    nodes = nodes.join(open_bases.select("base"), "base").withColumn("linked", F.col("weight") <= F.col("limit"))
    entries = nodes.withColumn("difference", F.explode("differences")).drop("differences", "limit")
    common = entries.groupBy("base", "difference").agg(F.count("*").alias("members")).where("members > 1")
    # What only one node has is shared with none, so it stands before all others and needs no place.
    entries = entries.join(common, ["base", "difference"])
    order = Window.partitionBy("base", "node").orderBy(F.desc("members"), "difference")
    entries = entries.withColumn("follow", F.row_number().over(order)).join(nodes.select("base", "node", "limit"), ["base", "node"])
    entries = entries.withColumn("reach", (100 + percent) * F.col("follow") - F.col("weight") + F.col("limit"))
    # Nodes linked with the hub are in one group, so their partners are others, which weigh more than the limit.
    entries, name = entries.where(F.col("reach") >= F.when(F.col("linked"), F.col("limit") + 1).otherwise(percent)), ["base", "difference"]
    lists = entries.groupBy(name).agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        *(f(F.when(who, F.col(c))).alias(f"{f.__name__}_{c}_{label}") for f, c in ((F.min, "weight"), (F.max, "reach"))
          for who, label in ((F.lit(True), "any"), (~F.col("linked"), "apart")))).where("low < high").drop("low", "high")
    entries = entries.join(lists, name).where(
        "weight <= if(linked, max_reach_apart, max_reach_any) and reach >= if(linked, min_weight_apart, min_weight_any)")
    entries = entries.select(*name, "node", "component", "weight")
    lists = entries.groupBy(name).agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min(F.struct("weight", "node")).alias("lightest")).where("low < high")
    return entries.join(lists.select(*name, F.col("lightest.node").alias("hub")), name).where("node != hub").select("base", "hub", "node").distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    A document's set holds its distinct runs of ``size`` words (white-space separated, A-Z
    lower-cased); a shorter text is one run. Two documents are linked if their sets share at least
    ``percent`` % of their union. ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks that document.

    Null texts and texts without words have the empty set and are linked with nothing. Rows without a
    ``doc_id`` are linked with nothing, have no component and are kept. Rows that repeat a ``doc_id``
    are looked at one by one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "near-duplicates")
    described = stored(describe_sets(docs, size), f"{folder}/sets")
    named = described.where("doc_id is not null and n_shingles > 0")
    nodes = stored(named.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("node")), f"{folder}/nodes")
    first = named.join(nodes, ["name_a", "name_b"]).where("doc_id = node").dropDuplicates(["node"])

    entries = first.select("node", F.explode("lists").alias("list"))
    lists = entries.groupBy("list").agg(F.count("*").alias("members")).where("members > 1")
    entries = stored(entries.join(lists, "list"), f"{folder}/entries-0")
    # A hub should be the text the others derive from: the one whose lists have most members.
    fame = entries.groupBy("node").agg(F.sum("members").alias("fame"))
    entries = stored(entries.drop("members").join(fame, "node"), f"{folder}/entries")
    compared = stored(first.join(fame, "node", "left_semi").select("node", "sketch"), f"{folder}/sketches")
    wanted = compared.select(F.col("node").alias("doc_id"))
    sets = docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = stored(full_sets(sets, size).dropDuplicates(["doc_id"]), f"{folder}/shingles")

    best = entries.groupBy("list").agg(F.max(F.struct("fame", -F.col("node"), "node")).alias("hub"))
    entries = entries.join(best, "list")
    # Lists that hang together should have one hub, so each takes the best that its own hub meets in any list.
    better = stored(entries.groupBy("node").agg(F.max("hub").alias("better")), f"{folder}/better")
    for _ in range(2):
        better = better.join(better.select(F.col("node").alias("via"), F.col("better").alias("next")), F.col("better.node") == F.col("via")).select(
            "node", F.col("next").alias("better"))
    led = entries.select("list", "node", F.col("hub.node").alias("first")).join(better.withColumnRenamed("node", "first"), "first")
    entries = stored(led.select("list", "node", F.col("better.node").alias("hub")), f"{folder}/hubs")
    pairs = entries.where("node != hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(compared.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = stored(likely_pairs(pairs, percent / 100 - ESTIMATE_MARGIN), f"{folder}/likely")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    links = stored(pairs.where(100 * shared >= percent * (total - shared)).select("a", "b"), f"{folder}/links")
    groups = stored(neighbour_groups(links), f"{folder}/groups")

    placed = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = placed.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    pairs = entries.join(unsettled.select("list"), "list").where("node != hub").select("hub", "node").distinct()
    known = stored(differences(pairs, sets), f"{folder}/differences")
    for step in count():
        hubs = stored(open_hubs(known, groups), f"{folder}/open-{step}")
        found = stored(member_links(known.join(hubs.where("few"), "hub", "left_semi"), groups, percent), f"{folder}/links-{step}")
        links, many = links.unionByName(found), hubs.where("not few")
        if many.isEmpty():
            break
        known = known.join(many, "hub", "left_semi")
        pairs = stored(next_pairs(known, groups, percent), f"{folder}/pairs-{step}")
        known = stored(rebased(pairs, known), f"{folder}/differences-{step}")
        near = known.where(100 * F.size("gone") + percent * F.size("added") <= (100 - percent) * F.col("size"))
        links = links.unionByName(near.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")))
        groups = stored(connected(links, f"{folder}/connected-{step}"), f"{folder}/groups-{step}")
    groups = stored(connected(links, f"{folder}/connected"), f"{folder}/components")

    out = described.join(nodes, ["name_a", "name_b"], "left")
    out = out.join(groups, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to, at an overlap of 85 %."""
    return near_duplicate_groups(documents_table(spark, folder), percent=85)
