"""Scoring toxicity with a linear classifier on character n-grams.

Every text is the set of its byte n-grams, hashed into a fixed number of
features.  Naive Bayes log-count ratios of labelled documents scale the features;
a logistic regression on the scaled features is fitted on a part of them.
Labels are sampled before they meet any text, so training costs the same for a
corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.llm.hashing import LETTER_WORD, LOWER, PRIME, sorted_distinct, text_slices
from mallmetrics.llm.tables import corpus_table, kept_table

GRAM_BYTES = (4, 5)
FEATURE_BITS = 18
#: Small slices keep all arrays of a step in the processor's cache.
SLICE_BYTES = 1 << 19
COUNT_PARTS = 64
#: The regression may use every feature whose log ratio is at least LEAST_RATIO and so many standard errors.
CLEAR_RATIO = 3.0
#: A feature is three times as frequent in one class as in the other.
LEAST_RATIO = float(np.log(3))
#: About so many labelled documents of each class, chosen by a hash of doc_id, give the ratios.
CLASS_DOCS = 20_000
#: About so many of them fit the regression's weights.
SAMPLE_DOCS = 10_000
TOXIC_FROM = 0.3
SPACE_FOLDED = np.where(LETTER_WORD, LOWER, 32).astype(np.uint64)


def gram_features(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The set of features of every row, as sorted (row, feature) pairs.

    Everything but letters and digits counts as a space.  `chosen`: for each
    feature its number among those to keep, or -1."""
    folded = SPACE_FOLDED[data]
    keys = []
    value, size = np.zeros(len(folded), np.uint64), 0
    for length in GRAM_BYTES:
        while size < length:
            n = max(0, len(folded) - size)
            value = (value[:n] << np.uint64(8)) | folded[size:]
            size += 1
        feature = ((value * np.uint64(PRIME)) ^ np.uint64(length)) * np.uint64(PRIME) >> np.uint64(64 - FEATURE_BITS)
        inside = np.ones(len(feature), bool)
        for back in range(1, length):
            at = offsets[1:-1] - back
            inside[at[(at >= 0) & (at < len(inside))]] = False
        if chosen is not None:
            number = chosen[feature.astype(np.int64)]
            at = np.flatnonzero(inside & (number >= 0))
            feature = number[at]
        else:
            at = np.flatnonzero(inside)
            feature = feature[at]
        keys.append((np.searchsorted(offsets, at, side="right") - 1).astype(np.uint32) << np.uint32(FEATURE_BITS) | feature.astype(np.uint32))
    keys = sorted_distinct(np.concatenate(keys))
    return (keys >> np.uint32(FEATURE_BITS)).astype(np.int64), (keys & np.uint32((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            rows, features = gram_features(data, offsets)
            for label in (0, 1):
                counts[label] += np.bincount(features[toxic[first + rows] == label], minlength=1 << FEATURE_BITS)
    if counts.any():
        parts = counts.reshape(2, COUNT_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32())] + [pa.array([p.tobytes() for p in side]) for side in parts],
                                         ["part", "clean", "toxic"])


def _add(table: pa.Table) -> pa.Table:
    total = [np.sum([np.frombuffer(b, np.int64) for b in table.column(c).to_pylist()], axis=0).tobytes() for c in ("clean", "toxic")]
    return pa.table({"part": table.column("part")[:1], "clean": pa.array([total[0]]), "toxic": pa.array([total[1]])})


@dataclass(frozen=True)
class ToxicityModel:
    """`chosen`: number of each feature among the used ones, or -1; `weights` of those; `bias`."""
    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, features = gram_features(data, offsets, self.chosen)
        total = np.bincount(rows, self.weights[features], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _logistic_fit(rows, features, ratios, labels, passes: int = 200, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights (already times the ratios) and bias of a logistic regression, by Adam on all rows."""
    weights, bias, rate = np.zeros(len(ratios)), 0.0, 0.05
    mean, square = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    values = ratios[features]
    for step in range(1, passes + 1):
        total = np.bincount(rows, values * weights[features], minlength=len(labels)) + bias
        miss = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(features, values * miss[rows], minlength=len(ratios)) + penalty * weights, miss.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * ratios, float(bias)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on `labelled`: doc_id, text, toxic (0 or 1), and weight, how many documents a row stands for (1, if there is no such column).

    Log-count ratios come from all rows, the regression's weights from about
    SAMPLE_DOCS of them.  Without any row of one class every text gets a score
    near that class's share."""
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"), weight.alias("weight"))
    labelled = kept_table(labelled, "labelled")
    parts = (labelled.mapInArrow(_count, "part int, clean binary, toxic binary").groupBy("part")
             .applyInArrow(_add, "part int, clean binary, toxic binary").orderBy("part").collect())
    classes = {r["toxic"]: r for r in labelled.groupBy("toxic").agg(F.count("*").alias("rows"), F.sum("weight").alias("weight")).collect()}
    if len(classes) < 2:
        share = (sum(r["rows"] for t, r in classes.items() if t) + 0.1) / (sum(r["rows"] for r in classes.values()) + 1)
        return ToxicityModel(np.full(1 << FEATURE_BITS, -1, np.int32), np.zeros(1), float(np.log(share / (1 - share))))
    clean, toxic = (np.concatenate([np.frombuffer(r[c], np.int64) for r in parts]) for c in ("clean", "toxic"))
    ratio = np.log((toxic + 1) / (classes[1]["rows"] + 2)) - np.log((clean + 1) / (classes[0]["rows"] + 2))
    best = np.flatnonzero(np.abs(ratio) >= np.maximum(LEAST_RATIO, CLEAR_RATIO * np.sqrt(1 / (clean + 1) + 1 / (toxic + 1))))
    chosen = np.full(1 << FEATURE_BITS, -1, np.int32)
    chosen[best] = np.arange(len(best))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                rows, found = gram_features(data, offsets, chosen)
                bounds = np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32)
                found = [found[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, len(found)), pa.array(found, pa.binary())], ["toxic", "features"])

    sample = labelled.where(chosen_share(F.struct("doc_id", F.lit("fit")), SAMPLE_DOCS / sum(r["rows"] for r in classes.values())))
    sample = sample.mapInArrow(features, "toxic int, features binary").collect()
    sets = [np.frombuffer(r["features"], np.int32) for r in sample]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    weights, bias = _logistic_fit(rows, np.concatenate(sets), ratio[best], np.array([r["toxic"] for r in sample]))
    # The classes were not sampled alike; the odds are those of all labelled documents again.
    odds = [classes[t]["weight"] / classes[t]["rows"] for t in (0, 1)]
    return ToxicityModel(chosen, weights, bias + float(np.log(odds[1] / odds[0])))


def chosen_share(key: Column, share: Column | float) -> Column:
    """True for about `share` of all keys, and always for the same ones."""
    share = F.lit(share) if isinstance(share, float) else share
    return F.shiftrightunsigned(F.xxhash64(key), 11) < share * float(1 << 53)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row for each row of `docs`: doc_id, text_key (a hash of the text), score from 0 to 1; null texts count as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(data, offsets) for _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                             ["doc_id", "text_key", "score"])
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, text_key long, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with the labels that a model may learn from, about CLASS_DOCS of each class: doc_id, text, toxic, weight."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic in (0, 1)")
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, CLASS_DOCS / size.get(1, 1))).otherwise(min(1.0, CLASS_DOCS / size.get(0, 1)))
    few = known.where(chosen_share(F.col("doc_id"), share)).select("doc_id", "toxic", (1 / share).alias("weight"))
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")  # about 2 * CLASS_DOCS rows at most


def without_toxic_text(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` without the documents that score TOXIC_FROM or more; columns stay as they are."""
    toxic = kept_table(toxicity_scores(docs, model).where(F.col("score") >= TOXIC_FROM).select("doc_id", "text_key").distinct(), "toxic")
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["doc_id"]) & (F.xxhash64(docs["text"]) == toxic["text_key"]), "left_anti")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents by a model that learned from three quarters of the labels."""
    docs = corpus_table(spark, tables, "documents")
    scores = toxicity_scores(docs, fit_toxicity(training_rows(docs, corpus_table(spark, tables, "labels"))))
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
