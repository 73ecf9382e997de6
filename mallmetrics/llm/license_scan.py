"""Finding licenses in text by voting on diagonals.

Rolling word k-grams of the documents are joined to the places where licence
templates hold the same k-gram.  Hits of one passage lie on one diagonal: their
place in the document minus their place in the template is the same.  Votes are
summed by diagonal, diagonals that lie close together (a word more or less) are
merged, and a passage counts when it covers enough of its template and holds
the words that tell its license from similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.llm.hashing import LETTER_WORD, gram_hashes, text_slices, word_hashes
from mallmetrics.llm.tables import corpus_table, joined_by_text, kept_table

GRAM_WORDS = 3
#: Diagonals up to so many words apart belong to one passage.
NEIGHBOUR_WORDS = 4
#: Share of a template's k-grams that a passage must hold.
LEAST_COVER = 0.6


@dataclass(frozen=True)
class Template:
    """`exact`: every word must be there in a row; else most of the passage suffices.

    `deciding`: words in a row, as in similar licenses they are not; one of these must stand in the passage."""
    label: str
    text: str
    exact: bool = False
    deciding: tuple[str, ...] = ()


PHRASES = (Template("mit", "under the mit license", True), Template("apache-2", "apache license version 2", True),
           Template("cc-by-nc", "cc by nc", True))
#: Notices by which widespread licenses announce themselves in a file.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction", deciding=("deal in",)),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
             deciding=("apache",)),
    Template("gpl", "licensed under the gnu general public license", deciding=("gnu general",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
             deciding=("gnu general",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
             deciding=("noncommercial", "non commercial")),
)
TEMPLATES = PHRASES + NOTICES


def phrase_grams(text: str, size: int) -> list[int]:
    """Hashes of the runs of `size` words of `text`."""
    (_, data, offsets), = text_slices(pa.array([text]))
    return gram_hashes(word_hashes(data, offsets, LETTER_WORD)[0], size).view(np.int64).tolist()


def template_grams(templates: tuple[Template, ...]) -> list[tuple[int, int, int, int, bool]]:
    """Template number, place, hash and number of words of every k-gram of the templates, and of their deciding words (last: True)."""
    out = []
    for number, template in enumerate(templates):
        out += [(number, place, gram, GRAM_WORDS, False) for place, gram in enumerate(phrase_grams(template.text, GRAM_WORDS))]
        # All ways to write the deciding words stand where the template has the first of them.
        place = len(template.text[:template.text.index(template.deciding[0])].split()) if template.deciding else 0
        out += [(number, place, *phrase_grams(words, len(words.split())), len(words.split()), True) for words in template.deciding]
    return out


def _hits(templates: tuple[Template, ...]):
    grams_of = {}
    for _, _, gram, size, _ in template_grams(templates):
        grams_of.setdefault(size, set()).add(gram)
    wanted_of = {size: np.sort(np.array(list(grams), np.int64).view(np.uint64)) for size, grams in grams_of.items()}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words, counts = word_hashes(data, offsets, LETTER_WORD)
                ends = np.cumsum(counts)
                found = []
                for size, wanted in wanted_of.items():
                    grams = gram_hashes(words, size)
                    at = np.flatnonzero(wanted[np.searchsorted(wanted, grams).clip(max=len(wanted) - 1)] == grams)
                    rows = np.searchsorted(ends, at, side="right")
                    inside = at + size <= ends[rows] if len(at) else np.zeros(0, bool)
                    found.append((at[inside], rows[inside], grams[at[inside]]))
                at, rows, grams = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, rows, grams = at[order], rows[order], grams[order]
                bounds = np.searchsorted(rows, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, len(counts)) for c in ("doc_id", "text_key")]
                    + [pa.array(counts), pa.ListArray.from_arrays(bounds, pa.array(grams.view(np.int64))),
                       pa.ListArray.from_arrays(bounds, pa.array(at - (ends - counts)[rows]))],
                    ["doc_id", "text_key", "n_words", "grams", "places"])
    return hits


def license_passages(hits: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Passages of the templates: doc_id, text_key, template, first_word, cover (0 to 1).

    `hits`: doc_id, text_key and the arrays grams and places of k-grams that a template holds."""
    spark = hits.sparkSession
    places = spark.createDataFrame(template_grams(templates), "template int, template_place long, gram long, gram_words int, deciding boolean").drop("gram_words")
    sizes = spark.createDataFrame([(n, len(t.text.split()) - GRAM_WORDS + 1, t.exact, not t.deciding) for n, t in enumerate(templates)],
                                  "template int, size int, exact boolean, alone boolean")
    votes = (hits.select("doc_id", "text_key", F.explode(F.arrays_zip("grams", "places")).alias("hit"))
             .select("doc_id", "text_key", F.col("hit.grams").alias("gram"), F.col("hit.places").alias("place")).distinct()
             .join(places, "gram").withColumn("diagonal", F.col("place") - F.col("template_place")).join(sizes, "template"))
    diagonals = (votes.groupBy("doc_id", "text_key", "template", "size", "exact", "alone", "diagonal")
                 .agg(F.collect_set(F.when(~F.col("deciding"), F.col("template_place"))).alias("covered"), F.max("deciding").alias("decided")))
    order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOUR_WORDS, F.lit(True)) | F.col("exact")
    passages = (diagonals.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
                .groupBy("doc_id", "text_key", "template", "size", "exact", "alone", "passage")
                .agg(F.min(F.when(F.size("covered") > 0, F.col("diagonal"))).alias("first_word"), F.max("decided").alias("decided"),
                     F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("votes")))
    cover = F.col("votes") / F.col("size")
    return (passages.where(F.when(F.col("exact"), F.col("votes") == F.col("size")).otherwise((cover >= LEAST_COVER) & (F.col("alone") | F.col("decided"))))
            .select("doc_id", "text_key", "template", F.greatest("first_word", F.lit(0)).alias("first_word"), cover.alias("cover")))


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licenses of every row of `docs`.

    Returns doc_id, n_words, n_base (all places of the phrases), first_word and
    last_word (the smallest and largest of them, else null), base_labels (of the
    phrases), labels (of the notices too) and score (the best cover).

    Null and empty texts have no words and no labels.  Equal rows get equal
    results.  Other columns are not read."""
    templates = phrases + notices
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    hits = kept_table(texts.mapInArrow(_hits(templates),
                                       "doc_id long, text_key long, n_words long, grams array<long>, places array<long>"), "license_hits")
    base = F.col("template") < len(phrases)
    label = F.element_at(F.array(*[F.lit(t.label) for t in templates]), F.col("template") + 1)
    listed = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = license_passages(hits.where(F.size("grams") > 0), templates).groupBy("doc_id", "text_key").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"), listed(F.when(base, label)).alias("base_labels"),
        listed(label).alias("labels"), F.max("cover").alias("score"))
    return joined_by_text(hits, found).select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses of all documents."""
    return scan_licenses(corpus_table(spark, tables, "documents"))
