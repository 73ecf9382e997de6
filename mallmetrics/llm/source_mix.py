"""Mixing the sources of a corpus to target weights.

Every document gets a random key, which is a hash and so the same in every run.
Within its source it stands in the order of its key; what its source has before
it, in words, decides whether and how often the mix takes it.  Keys are cut into
ranges, and the sums over ranges carry the count from one to the next, so that
a source of any size is sorted and summed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.llm.tables import corpus_table, kept_table

#: A range of keys holds about so many documents of all sources together.
RANGE_DOCS = 5_000
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def repeated_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The sources of `docs`, by name and null last, with the given weights in turn: source, weight."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), nth % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, epochs: int) -> DataFrame:
    """How many words each source gives: source, source_size, target.

    All sources together give `share` times their size, by weight, but none more
    than `epochs` times its own.  What one can't give, the others share by weight:
    all that are not full stand at one level of words per unit of weight."""
    given = weights.select(F.col("source").alias("weighed"), "weight")
    full = F.col("source_size") * epochs
    sources = (sizes.join(given, F.col("source").eqNullSafe(F.col("weighed")), "left")
               .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), full.alias("full")))
    by_level = Window.orderBy(F.when(F.col("weight") > 0, F.col("full") / F.col("weight")).asc_nulls_last(), "source")
    fuller = F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    # The level rises with every source that is full, and is highest when all of those are left out.
    level = F.when(F.col("weight") > 0, (F.sum("source_size").over(everything) * share - fuller) / others)
    sources = sources.withColumn("level", level)
    target = F.least(F.col("full").cast("double"), F.col("weight") * F.coalesce(F.max("level").over(everything), F.lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))


def mix_shares(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: int = 2, carried: Sequence[str] = ()) -> DataFrame:
    """How much of each document a mix takes whose sources have the given weights.

    `weights`: source, weight; sources without one give nothing.  Returns for
    each row of `docs`: doc_id, source, the columns in `carried`, size (words),
    source_size, target (words its source gives) and taken: size for each epoch
    that the source goes through as a whole, and for the last one what is left of
    the target when the document's turn comes.  Sources meet their target to the word.

    Null texts have no words; rows without a source form one.  Repeated rows
    count each; an empty table gives an empty mix."""
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    ranges = docs.count() // RANGE_DOCS + 1
    sized = docs.select("doc_id", "source", *carried, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("key"))
    sized = kept_table(sized.withColumn("key_range", F.expr(f"key div {(1 << 63) // ranges + 1}")), "sized")
    sums = sized.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, epochs)
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("key_range").alias("in_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = kept_table(starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"), "range_starts")
    in_order = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = (sized.withColumn("up_to", F.sum("size").over(in_order))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("in_range"))))
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    left = words - whole * F.col("source_size") - (F.col("start") + F.col("up_to") - F.col("size"))
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return rows.select("doc_id", "source", *carried, "size", "source_size", "target", taken.alias("taken"))


def mixed_texts(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: int = 2) -> DataFrame:
    """The texts of the mix, once for each time that it takes them: doc_id, source, epoch (from 0), text.

    A text that is taken in part comes with its first words, joined by one space."""
    shares = mix_shares(docs, weights, share, epochs, ["text"]).where("taken > 0")
    left = F.col("taken") - F.col("epoch") * F.col("size")
    words = F.slice(F.array_remove(F.split("text", SPACE), ""), F.lit(1), left.cast("int"))
    last = F.ceil(F.col("taken") / F.col("size")) - 1
    return (shares.select("doc_id", "source", "text", "size", "taken", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("epoch"))
            .select("doc_id", "source", "epoch", F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(words, " ")).alias("text")))


def weighted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A mix of half as many words again as all documents have, with weights 3, 1 and 2 in turn and two epochs at most."""
    docs = corpus_table(spark, tables, "documents")
    return mix_shares(docs, repeated_weights(docs, (3, 1, 2)), 1.5, 2).drop("source")
