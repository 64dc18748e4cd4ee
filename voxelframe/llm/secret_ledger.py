"""Scans every version of every file for secrets, each distinct content once.

A content is known by its hash, whatever paths and versions hold it. The ledger lists which content
was scanned under which version of which rule, with what it found. A scan reads only contents with
unseen pairs of rule and version, and joins the findings of all to every path. Only DataFrame
operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelframe.llm.storage import documents_table, shared_folder, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``group`` of ``pattern`` has at least ``least`` characters."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]*+:[^\s/@]++@", version=2),
)

LEDGER_COLUMNS = ("blob", "kind", "version", "spans")


def scan_contents(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The matches in (blob, content, unseen kinds): blob, kind, start, end, in code points, end exclusive."""
    found = F.array(*(
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.pattern).alias("pattern"), F.lit(r.group).alias("part"), F.lit(r.least).alias("least"),
                 F.when(F.array_contains("unseen", r.kind), F.regexp_extract_all("content", F.lit(r.pattern), F.lit(0))).alias("matches"))
        for r in rules))
    # Repeated rows of one path bring a content more than once; each is followed by itself.
    hits = contents.withColumn("copy", F.monotonically_increasing_id()).select("blob", "copy", "content", F.explode(F.filter(found, lambda f: F.size(f["matches"]) > 0)).alias("f"))
    # The text before a match and the matches before it add up to where it begins.
    hits = hits.select("blob", "copy", "f.kind", "f.pattern", "f.part", "f.least", F.col("f.matches").alias("match"),
                       F.expr("transform(split(content, f.pattern), p -> length(p))").alias("gap"))
    rows = hits.select("blob", "copy", "kind", "pattern", "part", "least", F.posexplode(F.arrays_zip("match", "gap")).alias("n", "m"))
    rows = rows.where("m.match is not null").select("*", F.length("m.match").alias("size"))
    so_far = Window.partitionBy("copy", "kind").orderBy("n")
    end = F.sum(F.col("m.gap") + F.col("size")).over(so_far)
    counted = F.length(F.expr("regexp_extract(m.match, pattern, part)")) >= F.col("least")
    return (rows.select("blob", "kind", (end - F.col("size")).alias("start"), end.alias("end"), counted.alias("counted"))
            .where("counted").drop("counted"))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings of every path, and the ledger's new rows.

    ``versions`` has path and content, one row per path and version of the file. ``ledger`` has the
    columns blob, kind, version and spans, as earlier scans returned them; none scans everything. Returns
    ``versions`` without content but with ``blob`` and ``spans``, an array of (start, kind_order, kind,
    end) sorted by start and rule order; and the ledger rows of what was scanned now.

    A null content is an empty one. Repeated rows are returned as often as they come. Other columns
    pass, but for ``blob`` and ``spans``, which are overwritten. Empty tables give empty results.
    """
    folder = shared_folder(versions.sparkSession, "secret-ledger")
    versions = (versions.drop("blob", "spans").withColumn("content", F.coalesce("content", F.lit("")))
                .withColumn("blob", F.unhex(F.sha2("content", 256))))
    paths = stored(versions.drop("content"), f"{folder}/paths")
    kinds = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    holder = F.xxhash64("path").alias("holder")
    pairs = paths.groupBy("blob").agg(F.min(holder).alias("holder")).select("blob", "holder", F.explode(kinds).alias("k")).select("blob", "holder", "k.*")
    if ledger is not None:
        pairs = pairs.join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
    unseen = stored(pairs.groupBy("blob", "holder").agg(F.collect_set("kind").alias("unseen")), f"{folder}/unseen")

    # One path stands for all that share a content, so each content is moved and scanned once.
    contents = versions.select("blob", holder, "content").join(unseen.hint("shuffle_hash"), ["blob", "holder"])
    spans = scan_contents(contents, rules).distinct()
    order = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    spans = spans.groupBy("blob", "kind").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("kind_order"), "kind", "end"))).alias("spans"))
    spans = stored(spans, f"{folder}/spans")
    version = F.element_at(F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version))), F.col("kind"))
    scanned = unseen.select("blob", F.explode("unseen").alias("kind")).withColumn("version", version)
    news = scanned.join(spans, ["blob", "kind"], "left").select(*LEDGER_COLUMNS)

    known = spans.select("blob", "spans")
    if ledger is not None:
        known = known.unionByName(ledger.where(F.col("spans").isNotNull() & (F.col("version") == version)).select("blob", "spans"))
    known = known.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    return paths.join(known, "blob", "left"), news


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the three base kinds, their digest, and all spans."""
    docs = documents_table(spark, folder).select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found, _ = scan_versions(docs)
    base = F.filter("spans", lambda s: s["kind_order"] <= 3)
    joined = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))
    count = lambda kind: F.greatest(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    return found.select(F.col("path").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
