"""Near-duplicate documents: fast similarity sketches, banding, exact confirmation.

Every document becomes the set of its word shingles.  A sketch of that set is
filled in passes: each pass throws every shingle into one hashed place and a
place keeps the smallest value of the earliest pass; after as many passes as
places, pass i fills place i directly, so no place stays empty.  Two sketches
agree in a place with a probability equal to the similarity of their sets.
Documents that agree in a whole band of places are candidates; a candidate
pair becomes a link only when the full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.llm.components import connected_components
from mallmetrics.llm.hashing import PRIME, distinct_shingles, mix, text_slices
from mallmetrics.llm.tables import corpus_table, kept_table

SHINGLE_WORDS = 5
BANDS, BAND_PLACES = 24, 4
PLACES = BANDS * BAND_PLACES
EMPTY = np.uint64((1 << 64) - 1)
#: In a band's group of up to so many distinct documents every pair is confirmed.
#: In a larger group each document is confirmed against the group's most typical one first,
#: then what this leaves apart is compared in blocks.
PAIRED_GROUP = 12
#: A block holds about so many shingles; a short document counts as LEAST_SHINGLES.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 18, 256
#: Shingles of two blocks are compared in runs of so many.
BLOCK_COLUMNS = 4096


def similarity_sketches(rows: np.ndarray, hashes: np.ndarray, count: int, places: int = PLACES) -> np.ndarray:
    """Sketch of each of `count` sets, given as (row, element hash); sets without elements stay EMPTY."""
    sketches = np.full((count, places), EMPTY, np.uint64)
    flat = sketches.reshape(-1)
    for turn in range(2 * places):
        x = mix(hashes + np.uint64((turn + 1) * PRIME & (1 << 64) - 1))
        place = ((x >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64) if turn < places else turn - places
        np.minimum.at(flat, rows * places + place, np.uint64(turn << 56) | x & np.uint64((1 << 56) - 1))
        missing = (sketches == EMPTY).any(axis=1)[rows]
        if not missing.any():
            break
        rows, hashes = rows[missing], hashes[missing]
    return sketches


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """Keys under which similar sets meet: each band, and each band with the next one."""
    bands = np.zeros((len(sketches), BANDS), np.uint64)
    for i in range(BAND_PLACES):
        bands = mix(bands * np.uint64(PRIME) + sketches[:, i::BAND_PLACES])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    return np.concatenate([bands, mix(bands * np.uint64(PRIME) + np.roll(bands, 1, axis=1))], axis=1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            n = len(offsets) - 1
            rows, hashes = distinct_shingles(data, offsets, SHINGLE_WORDS)
            sizes = np.bincount(rows, minlength=n)
            sums = []
            for seed in (1, 2):
                totals = np.zeros(n, np.uint64)
                np.add.at(totals, rows, mix(hashes * np.uint64(PRIME) + np.uint64(seed)))
                sums.append(totals.view(np.int64))
            keys = band_keys(similarity_sketches(rows, hashes, n)).view(np.int64)
            keys = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, n), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]), keys],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def document_sketches(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, a 128-bit name of its shingle set, its band keys."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def band_members(sketches: DataFrame) -> DataFrame:
    """Documents with different sets that share a band key: band, doc_id, single (the key of one band alone), size (of the group).

    Copies of one set are represented by their smallest doc_id."""
    sets = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")))
    keys = kept_table(sets.select("doc_id", F.posexplode("bands").alias("place", "band")).select("doc_id", "band", (F.col("place") < BANDS).alias("single")), "bands")
    groups = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return kept_table(keys.join(groups, "band"), "members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a < b) to confirm first: all of small band groups, those with the most typical document of large ones.

    Their number grows with the number of documents, also in very large groups."""
    typical = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    small = members.where(F.col("size") <= PAIRED_GROUP)
    pairs = small.select("band", F.col("doc_id").alias("a")).join(small.select("band", F.col("doc_id").alias("b")), "band").where("a < b")
    large = members.where(F.col("size") > PAIRED_GROUP).join(typical, "doc_id")
    hubs = large.groupBy("band").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus_id"))).alias("hub"))
    spokes = (large.join(hubs, "band").select("doc_id", (-F.col("hub.minus_id")).alias("hub")).where("doc_id <> hub")
              .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")))
    return pairs.select("a", "b").union(spokes).distinct()


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                # Equal runs of rows are needed of both columns: take the shorter run.
                rest = batch.slice(start)
                n = min(len(next(text_slices(rest.column(c)))[2]) - 1 for c in ("text_a", "text_b"))
                part = rest.slice(0, n)
                sides = []
                for c in ("text_a", "text_b"):
                    rows, hashes = distinct_shingles(*next(text_slices(part.column(c), 1 << 62))[1:], SHINGLE_WORDS)
                    sides.append(rows.astype(np.uint64) << np.uint64(52) | hashes)
                sizes = [np.bincount((s >> np.uint64(52)).astype(np.int64), minlength=n) for s in sides]
                shared = np.intersect1d(*sides, assume_unique=True)
                shared = np.bincount((shared >> np.uint64(52)).astype(np.int64), minlength=n)
                linked = (100 * shared >= percent * (sizes[0] + sizes[1] - shared)) & (shared > 0)
                yield pa.RecordBatch.from_arrays([part.column(c).filter(pa.array(linked)) for c in ("a", "b")], ["a", "b"])
                start += n
    return confirm


def confirmed_links(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs whose full shingle sets have a similarity of `percent` or more."""
    pairs = kept_table(pairs, "pairs")
    # Written first, so that Spark knows the size of the ids before it decides whether texts must be exchanged.
    wanted = kept_table(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted")
    texts = kept_table(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(wanted, "doc_id", "left_semi"), "texts")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(_confirm(percent), "a long, b long")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            n = len(offsets) - 1
            rows, hashes = distinct_shingles(data, offsets, SHINGLE_WORDS)
            bounds = np.searchsorted(rows, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, n), pa.array(np.diff(bounds)),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc_id", "n_shingles", "shingles"])


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of `left` and each of `right`: is their similarity `percent` or more?"""
    sides = [(np.repeat(np.arange(len(side)), [len(s) for s in side]), np.concatenate(side)) for side in (left, right)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), BLOCK_COLUMNS):
        some = common[start:start + BLOCK_COLUMNS]
        holds = []
        for side, (rows, hashes) in zip((left, right), sides):
            column = np.searchsorted(some, hashes).clip(max=len(some) - 1)
            found = some[column] == hashes
            holds.append(np.zeros((len(side), len(some)), np.float32))
            holds[-1][rows[found], column[found]] = 1
        shared += holds[0] @ holds[1].T
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    return (100 * shared.astype(np.int64) >= percent * (sizes - shared.astype(np.int64))) & (shared > 0)


def _block_links(percent: int):
    def block_links(table: pa.Table) -> pa.Table:
        """Links that connect what similar sets connect between the two sides of a pair of blocks; at most one for each document."""
        sides = [table.filter(pa.array(table.column("apart").to_numpy() == apart)) for apart in (True, False)]
        if not all(map(len, sides)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        ids = [side.column("doc_id").to_numpy() for side in sides]
        similar = similar_sets(*([np.frombuffer(s, np.uint64) for s in side.column("shingles").to_pylist()] for side in sides), percent)
        a, b = np.nonzero(similar)
        labels = [i.copy() for i in ids]
        while (labels[0][a] != labels[1][b]).any():
            np.minimum.at(labels[0], a, labels[1][b])
            np.minimum.at(labels[1], b, labels[0][a])
        nodes, labels = np.concatenate(ids), np.concatenate(labels)
        return pa.table({"a": nodes[nodes != labels], "b": labels[nodes != labels]})
    return block_links


def remaining_links(docs: DataFrame, members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between members of one large band group that `groups` (node, component) leave apart.

    Everything outside a band group's largest component is compared with the
    whole group.  Both sides are dealt into blocks, so that no task holds a group."""
    large = members.where((F.col("size") > PAIRED_GROUP) & F.col("single")).select("band", "doc_id")
    large = large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    large = kept_table(large, "large_groups")
    main = (large.groupBy("band", "component").count().groupBy("band")
            .agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    split = kept_table(large.join(main, "band").select("band", "doc_id", (F.col("component") != F.col("main")).alias("apart")), "split_groups")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(split.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = kept_table(texts.mapInArrow(_shingle_sets, "doc_id long, n_shingles long, shingles binary").where("n_shingles > 0"), "shingle_sets")
    weight = F.greatest("n_shingles", F.lit(LEAST_SHINGLES))
    blocks = lambda total: F.ceil(F.coalesce(total, F.lit(0)) / BLOCK_SHINGLES).cast("int")
    sized = split.join(sets.select("doc_id", "n_shingles"), "doc_id").groupBy("band").agg(
        blocks(F.sum(F.when(F.col("apart"), weight))).alias("apart_blocks"), blocks(F.sum(weight)).alias("all_blocks"))
    # A document outside the largest component stands on both sides.
    dealt = split.join(sized, "band").withColumn("apart", F.explode(F.when(F.col("apart"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("apart"), F.col("apart_blocks")).otherwise(F.col("all_blocks"))).cast("int")
    others = F.when(F.col("apart"), F.col("all_blocks")).otherwise(F.col("apart_blocks"))
    dealt = (dealt.where("apart_blocks > 0").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .select("band", "doc_id", "apart", F.when(F.col("apart"), F.col("own")).otherwise(F.col("other")).alias("apart_block"),
                     F.when(F.col("apart"), F.col("other")).otherwise(F.col("own")).alias("all_block")))
    return (dealt.join(sets.select("doc_id", "shingles"), "doc_id").groupBy("band", "apart_block", "all_block")
            .applyInArrow(_block_links(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar text.

    Returns one row for each row of `docs`: doc_id, n_shingles, set_a, set_b
    (the name of the shingle set), component_id (the smallest doc_id of the
    group) and kept (the document carries its group's smallest id).

    Null and empty texts have no shingles, are linked with nothing and stay.
    A document without doc_id is its own group and stays.  Rows that repeat a
    doc_id count as one document.  Other columns are not read."""
    sketches = kept_table(document_sketches(docs), "sketches")
    members = band_members(sketches)
    links = kept_table(confirmed_links(docs, candidate_pairs(members), percent), "confirmed")
    groups = connected_components(links)
    more = kept_table(remaining_links(docs, members, groups, percent), "more_links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))
    named = sketches.drop("bands")
    copies = named.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"))
    labelled = copies.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return (named.join(labelled, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` with one document of each near-duplicate group; columns stay as they are.

    Of rows that repeat both doc_id and text one stays."""
    groups = near_duplicate_groups(docs, percent)
    ids = kept_table(groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("group_member"))
                     .agg(F.bool_and("kept").alias("stays"), F.count("*").alias("n_rows")).where("n_rows > 1 or not stays"), "group_ids")
    same = docs["doc_id"] == ids["group_member"]
    repeated = docs.join(ids.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids, same, "left_anti").unionByName(repeated)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 85 %."""
    return near_duplicate_groups(corpus_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id", "kept")
