"""Exact nearest neighbours by a block matrix join.

Vectors are packed into blocks; every query block meets every block of the
table once.  An int8 product of two blocks gives each cosine within a proven
error bound, so most pairs are ruled out cheaply; only the rest are computed in
double precision, and the best few of each query are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.llm.tables import corpus_table, kept_table

NEAREST = 5
BLOCK_ROWS = 2048
#: Blocks in a file, so that many tasks can share a table that came in few parts.
FILE_BLOCKS = 32
#: A task merges results once it holds so many.
MERGE_ROWS = 1 << 20


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id, vector (array<double>) and its length, without null, zero and non-finite vectors."""
    vector = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            for start in range(0, rows.num_rows, BLOCK_ROWS):
                part = rows.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(size)], pa.int32()), pa.array([part.column("vec_id").to_numpy().tobytes()]),
                     pa.array([part.column("vector").flatten().to_numpy().tobytes()])], ["size", "ids", "vectors"])


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """`vectors` in blocks of rows of one size: size, ids, vectors (both as bytes)."""
    return vectors.mapInArrow(_pack, "size int, ids binary, vectors binary")


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 form of unit vectors, their scale, and how far each lies from its int8 form."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((unit - small * scale[:, None]) ** 2).sum(axis=1))


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores of each query; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < count]


def block_neighbours(query_ids, queries, ids, vectors, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `count` nearest rows of a block for each query: query id, id, cosine."""
    (a, scale_a, error_a), (b, scale_b, error_b) = _rounded(queries), _rounded(vectors)
    # Products of int8 values sum exactly in float32 up to 1040 components.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T) * scale_a[:, None] * scale_b
    error = error_a[:, None] + error_b + error_a[:, None] * error_b + 1e-6
    own = query_ids[:, None] == ids
    least = np.where(own, -np.inf, near - error)
    kth = min(count, least.shape[1])
    bar = np.partition(least, least.shape[1] - kth, axis=1)[:, least.shape[1] - kth]
    q, c = np.nonzero((near + error >= bar[:, None]) & ~own)
    norm = lambda x: np.sqrt((x * x).sum(axis=1))
    scores = np.empty(len(q))
    for s in range(0, len(q), BLOCK_ROWS * 8):
        part = slice(s, s + BLOCK_ROWS * 8)
        scores[part] = (queries[q[part]] * vectors[c[part]]).sum(axis=1) / (norm(queries)[q[part]] * norm(vectors)[c[part]])
    keep = best_rows(query_ids[q], ids[c], scores, count)
    return query_ids[q[keep]], ids[c[keep]], scores[keep]


def _search(count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0

        def merged() -> list[np.ndarray]:
            query, ids, scores = (np.concatenate(x) for x in zip(*found))
            keep = best_rows(query, ids, scores, count)
            return [query[keep], ids[keep], scores[keep]]

        told = lambda x: pa.RecordBatch.from_arrays([pa.array(c) for c in x], ["query_id", "vec_id", "score"])
        for batch in batches:
            for row in batch.to_pylist():
                shape = (-1, row["size"])
                found.append(block_neighbours(np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(shape),
                                              np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(shape), count))
                rows += len(found[-1][0])
                if rows > MERGE_ROWS:
                    found = [merged()]
                    rows = len(found[0][0])
                    if rows > MERGE_ROWS / 2:  # mostly different queries: merged after the exchange
                        yield told(found[0])
                        found, rows = [], 0
        if found:
            yield told(merged())
    return search


def nearest_vectors(table: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """The `count` rows of `table` with the largest cosine to each row of `queries`.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id.  Rows with the query's own id are no
    candidates.  Null, zero and non-finite vectors take no part, nor do vectors
    of another size than the query's.  A query id that repeats is asked once;
    repeated candidates stand for themselves."""
    blocks = kept_table(vector_blocks(usable_vectors(table)), "vector_blocks", file_rows=FILE_BLOCKS)
    asked = kept_table(vector_blocks(usable_vectors(queries).dropDuplicates(["vec_id"])), "query_blocks")
    # Each task reads a part of either side from the written blocks: no copies of the queries are shuffled or pass through the driver.
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).hint("shuffle_replicate_nl")
    found = (blocks.join(asked, "size").select("size", "query_ids", "queries", "ids", "vectors")
             .mapInArrow(_search(count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings to every fiftieth one, among all."""
    table = corpus_table(spark, tables, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"))
