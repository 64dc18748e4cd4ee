"""Finds benchmark passages in training text through a positional inverted index.

The index holds one posting per training token: a hash of the word, its document and its position.
A phrase is looked up from its rarest words: their posting lists, shifted by the words' places in the
phrase, must agree on where it begins. What is left is compared with the text itself. Only DataFrame
operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelframe.llm.storage import bloom_filtered_joins, documents_table, shared_folder, stored

#: What parts words: ASCII other than letters and digits. All other characters are part of words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a phrase whose posting lists are intersected before the text is read.
RAREST = 2


def words(text: Column) -> Column:
    """The words of a text in order, as written."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def term(word: Column) -> Column:
    """A word's key in the index; words that differ only in case share it."""
    return F.hash(F.lower(word))


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Store and return the postings of all tokens: key (a document's), term, position."""
    return stored(docs.select("key", F.posexplode(words(F.col("text"))).alias("position", "word"))
                  .select("key", term(F.col("word")).alias("term"), "position"), path)


def phrases(items: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` words of each item, or its whole text if shorter: item_id, phrase (lower-cased words)."""
    split = items.select("item_id", words(F.translate("text", UPPER, LOWER)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1))
    return (split.select("item_id", "all", F.explode(starts).alias("at"))
            .select("item_id", F.slice("all", F.col("at"), F.lit(size)).alias("phrase")).distinct())


def phrase_starts(index: DataFrame, wanted: DataFrame, folder: str, slack: int = 0) -> DataFrame:
    """Where phrases may begin: key, phrase_id, start, counted in words from 0.

    ``wanted`` has phrase_id and phrase. The lists of each phrase's rarest words are intersected
    after shifting them by the words' places. With ``slack`` the words may lie that many places off,
    which gives proximity matches; starts are then those of the rarest word.
    """
    terms = stored(wanted.select("phrase_id", F.posexplode("phrase").alias("place", "word"))
                   .select("phrase_id", "place", term(F.col("word")).alias("term")), f"{folder}/terms")
    vocabulary = stored(terms.select("term").distinct(), f"{folder}/vocabulary")
    frequency = index.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("postings"))
    rank = F.row_number().over(Window.partitionBy("phrase_id").orderBy("postings", "place"))
    ranked = terms.join(frequency, "term", "left").withColumn("postings", F.coalesce("postings", F.lit(0))).withColumn("rank", rank)
    rarest = F.array_sort(F.collect_list(F.when(F.col("rank") <= RAREST, F.struct("rank", "term", "place"))))
    # A phrase with a word that no document holds has no match.
    possible = ranked.groupBy("phrase_id").agg(F.min("postings").alias("fewest"), rarest.alias("rarest")).where("fewest > 0")
    # Overlapping phrases mostly have the same rarest words, equally far apart. Such a pattern is looked up once for all of them.
    place = F.col("rarest")[0]["place"]
    pattern = F.transform("rarest", lambda w: F.struct(w["rank"], w["term"], (w["place"] - place).alias("offset")))
    patterns = stored(possible.select("phrase_id", place.alias("place"), pattern.alias("pattern"))
                      .withColumn("pattern_id", F.xxhash64("pattern")), f"{folder}/patterns")
    anchors = stored(patterns.dropDuplicates(["pattern_id"]).select("pattern_id", F.size("pattern").alias("lists"), F.inline("pattern")), f"{folder}/anchors")
    hits = index.join(anchors, "term").select("key", "pattern_id", "rank", "lists", (F.col("position") - F.col("offset")).alias("at"))
    places = patterns.select("pattern_id", "phrase_id", "place")
    if not slack:
        # Repeated rows of a document repeat its postings, so the lists are counted, not the hits.
        found = F.expr("bit_count(bit_or(shiftleft(1, rank)))").alias("found")
        agreed = hits.groupBy("key", "pattern_id", "at").agg(found, F.first("lists").alias("lists")).where("found = lists")
        return agreed.join(places, "pattern_id").select("key", "phrase_id", (F.col("at") - F.col("place")).alias("start")).where("start >= 0")
    hits = hits.withColumn("cell", F.floor(F.col("at") / (slack + 1)))
    first = hits.where("rank = 1").withColumn("cell", F.explode(F.array(*(F.col("cell") + d for d in (-1, 0, 1)))))
    second = hits.where("rank = 2").select("key", "pattern_id", "cell", F.col("at").alias("other"))
    near = first.join(second, ["key", "pattern_id", "cell"], "left").where(f"lists = 1 or abs(at - other) <= {slack}")
    near = near.join(places, "pattern_id").where(f"least(at, other) - place >= {-slack}")
    return near.select("key", "phrase_id", (F.col("at") - F.col("place")).alias("start")).distinct()


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """``docs`` with how much of each text lies inside benchmark phrases.

    ``items`` has item_id and text. A phrase is any run of ``size`` words of an item, or all of a
    shorter one. Added columns: ``n_words``; ``n_hit``, words inside occurring phrases; ``item_ids``, the
    items with occurring phrases, sorted as strings; ``contaminated``, true if ``n_hit`` is at least
    ``percent`` % of ``n_words`` and not 0. Columns of those names are overwritten.

    Words are compared with A-Z lower-cased. Null and empty texts have no words and items without
    words no phrases. Rows that repeat a ``doc_id``, or have none, are judged by their own text. Empty
    tables give an empty result or clean documents.
    """
    folder = shared_folder(docs.sparkSession, "phrase-index")
    docs = docs.drop("n_words", "n_hit", "item_ids", "contaminated").withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    per_item = phrases(items, size)
    wanted = per_item.groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    wanted = stored(wanted.withColumn("phrase_id", F.xxhash64(F.array_join("phrase", " "))), f"{folder}/phrases")
    starts = phrase_starts(build_index(docs, f"{folder}/postings"), wanted.select("phrase_id", "phrase"), folder)
    found = starts.join(wanted, "phrase_id").groupBy("key").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("candidates"))
    found = stored(found, f"{folder}/candidates")

    own = words(F.translate("text", UPPER, LOWER))
    exact = F.filter("candidates", lambda c: F.slice(F.col("own"), c["start"] + 1, F.size(c["phrase"])) == c["phrase"])
    hit = F.flatten(F.transform("exact", lambda c: F.sequence(c["start"], c["start"] + F.size(c["phrase"]) - 1)))
    # Few documents have candidates. The others are left out before texts are shuffled; Spark plans that only for a side with a condition.
    matched = (docs.select("key", "text").join(found.where("size(candidates) > 0").hint("shuffle_hash"), "key")
               .withColumn("own", own).withColumn("exact", exact)
               .select("key", F.xxhash64("text").alias("text_hash"), F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten(F.col("exact.items")))).alias("item_ids"))
               .dropDuplicates(["key", "text_hash"]))
    with bloom_filtered_joins(docs.sparkSession):
        matched = stored(matched, f"{folder}/matched").where("n_hit > 0")
    counted = docs.withColumn("text_hash", F.xxhash64("text")).withColumn("n_words", F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long"))
    out = counted.join(matched, ["key", "text_hash"], "left").drop("key", "text_hash")
    return (out.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark's runs of 13 words."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return contamination(documents_table(spark, folder).select("doc_id", "text"), items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
