"""Finding benchmark passages in a corpus through a positional inverted index.

Every benchmark window is cut into pairs of words.  The index stores where those
pairs stand in the corpus, together with the words around each place.  A window
is looked up by its rarest pairs, so many that one of them is in place wherever
most of the window is, and its other words are intersected at their own offsets.
Everything runs as DataFrame operations; no row of the index depends on another document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.llm.tables import corpus_table, joined_by_text, kept_table

WINDOW_WORDS = 10
#: A window stands nearby if at least this share of its words is in place.
NEARBY_SHARE = 0.7
BLOCK_WORDS = 32
#: The key of a text's end in the index.
END_OF_TEXT = 0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(word: Column) -> Column:
    """`word` with A-Z in lower case and every other character as it is."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))


def text_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII; letter case is kept."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every run of WINDOW_WORDS words of every item (item_id, window: array); a shorter item is one window."""
    items = benchmark.select("item_id", F.transform(text_words(F.col("text")), ascii_lower).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(WINDOW_WORDS)).alias("window")).distinct())


def window_pairs(windows: DataFrame) -> DataFrame:
    """`windows` with the pairs of words that each is cut into (key, place): one row for each; a window of one word has that as its pair."""
    places = F.sequence(F.lit(0), F.greatest(F.size("window") - 2, F.lit(0)), F.lit(2))
    pair = lambda place: F.struct(F.xxhash64(F.get("window", place), F.get("window", place + 1)).alias("key"), place.alias("place"))
    return windows.select("item_id", "window", F.explode(F.transform(places, pair)).alias("pair")).select("item_id", "window", "pair.*")


def pair_postings(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The positional index of `pairs` (column key) over `docs`.

    One row for each place where such a pair stands: doc_id, text_key (a hash of
    the text), key, position, and `around`, the words from WINDOW_WORDS - 1
    before it to as many behind it, of which `ahead` stand before it.  Each
    document also has one row for the end of its text, with END_OF_TEXT as key.

    Texts are cut into short blocks, each with the words around it, so that no
    row is longer than a block."""
    around = WINDOW_WORDS - 1
    alone = not pairs.where(F.size("window") == 1).isEmpty()
    wanted = kept_table(pairs.select("key").distinct().union(docs.sparkSession.range(END_OF_TEXT, END_OF_TEXT + 1)), "index_keys")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text_words(F.col("text")).alias("words"))

    def block(start: Column) -> Column:
        ahead = F.least(start, F.lit(around))
        words = F.slice("words", start - ahead + 1, ahead + BLOCK_WORDS + around)
        return F.struct(start.alias("start"), ahead.alias("ahead"), F.transform(words, ascii_lower).alias("words"), (start + BLOCK_WORDS > F.size("words")).alias("is_last"))

    # Outer explosions, as arrays are never empty here and would be built twice to find that out.
    blocks = texts.select("doc_id", "text_key", F.explode_outer(F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(BLOCK_WORDS)), block)).alias("block"))
    blocks = blocks.select("doc_id", "text_key", "block.*")
    own = F.slice("words", F.col("ahead") + 1, F.lit(BLOCK_WORDS))
    keys = F.transform(own, lambda word, i: F.struct(i.alias("nth"), F.xxhash64(word, F.get("words", F.col("ahead") + i + 1)).alias("key")))
    if alone:
        keys = F.concat(keys, F.transform(own, lambda word, i: F.struct(i.alias("nth"), F.xxhash64(word).alias("key"))))
    end = F.struct(F.size(own).alias("nth"), F.lit(END_OF_TEXT).cast("long").alias("key"))
    places = blocks.select("doc_id", "text_key", "start", "ahead", "words", F.explode_outer(F.when(F.col("is_last"), F.array_append(keys, end)).otherwise(keys)).alias("at"))
    position, before = F.col("start") + F.col("at.nth"), F.least(F.col("start") + F.col("at.nth"), F.lit(around))
    return (places.withColumn("key", F.col("at.key")).join(wanted, "key")
            .select("doc_id", "text_key", "key", position.cast("long").alias("position"), before.alias("ahead"),
                    F.when(F.col("key") != END_OF_TEXT, F.slice("words", F.col("ahead") + F.col("at.nth") - before + 1, F.lit(1 + 2 * around))).alias("around")))


def rarest_pairs(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of `pairs` that windows are looked up by: those of each window that the corpus uses least.

    A nearby passage may differ in some places of the window, and each of them
    spoils one pair.  One pair more is looked up, so one always stands as it is.
    Pairs that the corpus never uses are among these but need no lookup."""
    uses = index.groupBy("key").count()
    by_use = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("uses"), "key", "place")))
    may_differ = F.size("window") - F.ceil(F.size("window") * NEARBY_SHARE).cast("int")
    return (pairs.join(uses, "key", "left").groupBy("item_id", "window").agg(by_use.alias("by_use"))
            .select("item_id", "window", F.explode(F.slice("by_use", F.lit(1), may_differ + 1)).alias("rare"))
            .where("rare.uses > 0").select("item_id", "window", "rare.key", "rare.place"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in a benchmark.

    Returns for each row of `docs`: doc_id, text_key, n_words, n_hit (words
    inside an occurrence of a benchmark window), items (ids, as sorted strings,
    of the items that occur), n_nearby (places where most words of a window,
    but not all, stand as in the benchmark).

    Null and empty texts have no words and no hits; neither have empty
    benchmarks.  Equal rows get equal results.  Other columns are not read."""
    pairs = kept_table(window_pairs(benchmark_windows(benchmark)), "window_pairs")
    index = kept_table(pair_postings(docs, pairs), "postings")
    windows = kept_table(rarest_pairs(pairs, index), "rarest_pairs")
    size, first = F.size("window"), F.col("ahead") - F.col("place")
    aligned = F.slice("around", F.greatest(first, F.lit(0)) + 1, size)
    in_place = F.size(F.filter(F.arrays_zip(F.col("window").alias("w"), F.slice("around", first + 1, size).alias("a")), lambda x: x["w"] == x["a"]))
    found = (index.where(F.col("key") != END_OF_TEXT).join(windows, "key").where(first >= 0)
             .select("doc_id", "text_key", "item_id", (F.col("position") - F.col("place")).alias("start"), size.alias("size"),
                     (aligned == F.col("window")).alias("exact"), in_place.alias("in_place"))
             .where(F.col("exact") | (F.col("in_place") >= F.col("size") * NEARBY_SHARE)).distinct())
    document = Window.partitionBy("doc_id", "text_key")
    earlier = document.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = (found.groupBy("doc_id", "text_key", "start").agg(
                F.max(F.when(F.col("exact"), F.col("start") + F.col("size"))).alias("end"),
                F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string"))).alias("items"))
            .withColumn("covered", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))))
    hits = runs.groupBy("doc_id", "text_key").agg(
        F.sum(F.greatest(F.col("end") - F.col("covered"), F.lit(0))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.count(F.when(F.col("end").isNull(), 1)).alias("n_nearby"))
    rows = index.where(F.col("key") == END_OF_TEXT).select("doc_id", "text_key", F.col("position").alias("n_words"))
    return joined_by_text(rows, hits).select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_nearby", F.lit(0)).alias("n_nearby"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark window; columns stay as they are."""
    hits = kept_table(benchmark_hits(docs, benchmark).where("n_hit > 0").select("doc_id", "text_key").distinct(), "contaminated")
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"]) & (F.xxhash64(docs["text"]) == hits["text_key"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand inside a benchmark window, and the items they come from."""
    hits = benchmark_hits(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_nearby")
