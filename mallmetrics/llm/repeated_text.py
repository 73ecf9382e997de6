"""Removing long passages that an earlier document already holds.

A passage is repeated if all of its WINDOW bytes stand in a document with a
smaller id.  Every window is assigned to its anchor, the 16-byte string in it
with the smallest hash, so equal windows always share an anchor.  Anchors that
only one document has rule out most text.  The text around the others is dealt
out by anchor and sorted there as suffixes, in two stages: suffixes smaller than
their successors are sorted directly, the rest follow from them by a scan of the
buckets of first bytes.  Neighbours in that order with WINDOW common bytes are
the repeats.  Anchors with too much text for one task are not sorted: their
windows are dealt out one by one, and equal windows meet by their own bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.llm.hashing import BYTE_CODES, PRIME, PRIME_INVERSE, mix, span_hashes, text_slices
from mallmetrics.llm.tables import corpus_table, empty_kept_table, joined_by_text, kept_table
from mallmetrics.session import shared_dir

WINDOW = 50
ANCHOR_BYTES = 16
SLICE_BYTES = 1 << 21
#: Passages are sorted in at least so many groups for each shuffle partition; a group is held in memory.
SORT_GROUPS = 16
#: A group should hold no more bytes of passages; of one that does, anchors with an eighth of it or more are taken out.
GROUP_BYTES = 1 << 22
POSITION_BITS = 24
BLOCK = 1 << 23


def window_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first and last window start, hash of the anchor.

    Windows lie within one row; `offsets` are the bounds of the rows in `data`."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for begin in range(0, max(0, len(data) - WINDOW + 1), BLOCK):
        part = data[begin:begin + BLOCK + WINDOW - 1]
        powers = np.full(len(part) + 1, PRIME, np.uint64)
        powers[0] = 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * np.multiply.accumulate(powers)[:-1], out=sums[1:])
        powers[1:] = PRIME_INVERSE
        grams = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * np.multiply.accumulate(powers)[:-ANCHOR_BYTES])
        # The low bits hold the place, so the leftmost of equal anchors wins.
        least = grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, WINDOW - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        bounds = offsets[(offsets > begin) & (offsets < begin + len(part))] - begin
        inside = np.ones(len(place) + 2, bool)
        inside[[0, -1]] = False
        for back in range(1, WINDOW):
            inside[1:-1][(bounds - back)[(bounds >= back) & (bounds - back < len(place))]] = False
        moved = place[1:] != place[:-1]
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | np.concatenate([[True], moved])))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.concatenate([moved, [True]])))
        out.append((first + begin, last + begin, grams[place[first]]))
    return tuple(np.concatenate(x) for x in zip(*out))


def byte_planes(numbers: np.ndarray) -> bytes:
    """First the lowest bytes of all 64-bit `numbers`, then their second ones and so on; numbers near each other compress well like this."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_byte_planes(planes: bytes, kind: type) -> np.ndarray:
    """The numbers that `byte_planes` laid out."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _anchors(parts: int):
    """Anchors of all texts by part, as packed hashes and doc_ids; `known`: another document of the slice has them too."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                starts, _, hashes = window_anchors(data, offsets)
                docs = ids[first + np.searchsorted(offsets, starts, side="right") - 1]
                order = np.lexsort((docs, hashes))
                hashes, docs = hashes[order], docs[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
                hashes, docs = hashes[new], docs[new]
                lead = np.ones(len(hashes), bool)
                lead[1:] = hashes[1:] != hashes[:-1]
                known = ~lead
                known[:-1] |= ~lead[1:]
                # One document speaks for an anchor of the slice; the others need no answer.
                for kind, chosen in ((0, lead & ~known), (1, lead & known), (2, known)):
                    part = hashes[chosen] % np.uint64(parts)
                    order = np.argsort(part, kind="stable")
                    bounds = np.searchsorted(part[order], np.arange(parts + 1))
                    h, d = hashes[chosen][order], docs[chosen][order]
                    rows = [(p, kind, byte_planes(h[a:b]), byte_planes(d[a:b])) for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
                                                     if rows else [pa.array([], t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary())],
                                                     ["part", "kind", "hashes", "docs"])
    return anchors


def _shared(table: pa.Table) -> pa.Table:
    """Of one part, the anchors that several documents have: doc_id, hash."""
    kinds = table.column("kind").to_pylist()
    hashes = [from_byte_planes(x, np.uint64) for x in table.column("hashes").to_pylist()]
    docs = [from_byte_planes(x, np.int64) for x in table.column("docs").to_pylist()]
    kind = np.repeat(kinds, [len(h) for h in hashes])
    hashes, docs = np.concatenate(hashes), np.concatenate(docs)
    answered, asked = kind == 2, np.flatnonzero(kind < 2)
    order = asked[np.lexsort((docs[asked], hashes[asked]))]
    h, d = hashes[order], docs[order]
    groups = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
    sizes = np.diff(groups, append=len(h))
    several = (d[groups] != d[groups + sizes - 1]) | (np.maximum.reduceat(kind[order], groups) == 1) if len(h) else np.zeros(0, bool)
    found = order[np.repeat(several, sizes) & (kind[order] == 0)]
    return pa.table({"doc_id": pa.array(np.concatenate([docs[answered], docs[found]])),
                     "hash": pa.array(np.concatenate([hashes[answered], hashes[found]]).view(np.int64))})


def smallest_holder(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each passage the smallest of the `docs` that hold a passage of its name."""
    order = np.lexsort((docs, names))
    lead = np.ones(len(order), bool)
    lead[1:] = names[order][1:] != names[order][:-1]
    smallest = np.empty(len(order), np.int64)
    smallest[order] = docs[order][np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
    return smallest


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text around the shared anchors of each document.

    Within a slice, equal passages are kept once, for the smallest doc_id; for the others they are repeats already (no bytes)."""
    for batch in batches:
        ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
        for at, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            first, last, hashes = window_anchors(data, offsets)
            rows = np.searchsorted(offsets, first, side="right") - 1
            shared = batch.column("shared").slice(at, len(offsets) - 1)
            counts = np.diff(shared.offsets.to_numpy())
            flat = shared.flatten().to_numpy().view(np.uint64)
            pair = lambda row, h: mix(h + row.astype(np.uint64) * np.uint64(PRIME))
            keep = np.isin(pair(rows, hashes), pair(np.repeat(np.arange(len(counts)), counts), flat))
            first, end, hashes, rows = first[keep], last[keep] + WINDOW, hashes[keep], rows[keep]
            docs = ids[at + rows]
            smallest = smallest_holder(span_hashes(data, first, end), docs)
            raw, begin = data.tobytes(), offsets[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(keys[at + rows]), pa.array(first - begin), pa.array(end - begin),
                 pa.array(hashes.view(np.int64)),
                 pa.array([raw[a:b] if own else None for a, b, own in zip(first.tolist(), end.tolist(), docs == smallest)], pa.binary())],
                ["doc_id", "text_key", "start", "end", "anchor", "passage"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes of `text` (bytes), ordered by at least their first WINDOW bytes, by two-stage sorting."""
    n = len(text)
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    turn = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.zeros(n, bool)  # than its successor
    smaller[turn < n - 1] = (text[turn[turn < n - 1]] < text[turn[turn < n - 1] + 1])
    eight = eight_bytes(text)
    direct = np.flatnonzero(smaller)
    direct = direct[np.lexsort([eight[direct + at] for at in range(WINDOW // 8 * 8, -1, -8)])]
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in np.unique(text).tolist():
        now = np.concatenate(induced[byte] or [np.zeros(0, np.int64)])
        bucket = [now]
        while len(now):  # runs of one byte: each suffix places the one before it
            now = now[now > 0] - 1
            now = now[text[now] == byte]
            bucket.append(now)
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for value, found in zip(values.tolist(), np.split(before, starts[1:])):
            induced[value].append(found)
    return np.concatenate(order)


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(WINDOW + 14, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    return padded


def joined_bytes(column: pa.ChunkedArray) -> np.ndarray:
    """The bytes of all values of a binary column without nulls, one after the other."""
    parts = [np.zeros(0, np.uint8)]
    for chunk in column.chunks:
        chunk = chunk.cast(pa.large_binary())
        _, offsets, data = chunk.buffers()
        if len(chunk) and data is not None:
            bounds = np.frombuffer(offsets, np.int64)
            parts.append(np.frombuffer(data, np.uint8)[bounds[chunk.offset]:bounds[chunk.offset + len(chunk)]])
    return np.concatenate(parts)


def _split_known(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The passages that a smaller doc_id holds as a whole, and the rest, which must be compared."""
    data = joined_bytes(table.column("passage"))
    ends = np.cumsum(table.column("end").to_numpy() - table.column("start").to_numpy())
    docs = table.column("doc_id").to_numpy()
    known = docs > smallest_holder(span_hashes(data, np.concatenate([[0], ends[:-1]]), ends), docs)
    return table.filter(pa.array(known)).select(["doc_id", "text_key", "start", "end"]), table.filter(pa.array(~known))


def _comparable(table: pa.Table) -> pa.Table:
    """The passages whose anchor several documents still have; no other has a window in common with another document."""
    anchors, docs = table.column("anchor").to_numpy(), table.column("doc_id").to_numpy()
    order = np.lexsort((docs, anchors))
    groups = np.flatnonzero(np.diff(anchors[order], prepend=anchors[order[:1]] - 1))
    sizes = np.diff(groups, append=len(order))
    several = docs[order[groups]] != docs[order[groups + sizes - 1]]
    return table.take(pa.array(np.sort(order[np.repeat(several, sizes)])))


def _repeats(table: pa.Table) -> pa.Table:
    """Of one part's passages, the bytes whose window a smaller doc_id holds too."""
    table = table.append_column("end", pc.add(table.column("start"), pc.binary_length(table.column("passage"))))
    whole, table = _split_known(table)
    table = _comparable(table)
    if not len(table):
        return whole
    lengths = (table.column("end").to_numpy() - table.column("start").to_numpy())
    text = joined_bytes(table.column("passage"))
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(text)) - begin[owner]
    order = suffix_order(text)
    order = order[place[order] <= lengths[owner[order]] - WINDOW]
    eight = eight_bytes(text)
    common = np.ones(max(0, len(order) - 1), bool)  # WINDOW bytes with the next suffix
    for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        word = eight[order + at]
        common &= word[1:] == word[:-1]
    groups = np.flatnonzero(np.concatenate([[True], ~common]))
    docs = table.column("doc_id").to_numpy()[owner[order]]
    smallest = np.repeat(np.minimum.reduceat(docs, groups), np.diff(groups, append=len(order)))
    hit = np.sort(order[docs > smallest])
    lead = np.ones(len(hit), bool)
    lead[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
    tail = np.append(lead[1:], True)[:len(hit)]
    row = owner[hit[lead]]
    start = table.column("start").to_numpy()[row]
    found = pa.table({"doc_id": table.column("doc_id").take(pa.array(row)), "text_key": table.column("text_key").take(pa.array(row)),
                      "start": pa.array(start + place[hit[lead]]), "end": pa.array(start + place[hit[tail]] + WINDOW)})
    return pa.concat_tables([whole, found])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("repeats").to_pylist()):
            merged = []
            for span in spans or ():
                if merged and span["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["end"])
                else:
                    merged.append([span["start"], span["end"]])
            kept, at = hashlib.sha256(), 0
            for start, end in [*merged, (len(text), 0)]:
                kept.update(text[at:start])
                at = end
            rows.append((len(text), sum(b - a for a, b in merged), len(merged), kept.hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column("doc_id")] + [pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def frequent_anchors(passages: DataFrame, groups: int) -> DataFrame:
    """Anchors (column anchor) with so much text that their sort group, of `groups`, would be too large."""
    group, size = F.pmod("anchor", F.lit(groups)), F.sum(F.col("end") - F.col("start"))
    full = passages.groupBy(group.alias("full")).agg(size.alias("size")).where(F.col("size") > GROUP_BYTES).select("full")
    return (passages.join(F.broadcast(full), group == F.col("full"), "left_semi").groupBy("anchor").agg(size.alias("size"))
            .where(F.col("size") >= GROUP_BYTES // 8).select("anchor"))


def repeated_windows(passages: DataFrame) -> DataFrame:
    """Windows of the passages that a smaller doc_id holds too, found without sorting: doc_id, text_key, start, end."""
    windows = (passages.withColumn("skip", F.explode(F.sequence(F.lit(0), (F.col("end") - F.col("start") - WINDOW).cast("int"))))
               .select("doc_id", "text_key", (F.col("start") + F.col("skip")).alias("start"),
                       F.substring("passage", F.col("skip") + 1, F.lit(WINDOW)).alias("window")))
    holders = windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("last > holder")
    return (windows.join(holders.drop("last"), "window").where("doc_id > holder")
            .select("doc_id", "text_key", "start", (F.col("start") + WINDOW).alias("end")))


def repeated_passages(docs: DataFrame, folder: str) -> DataFrame:
    """Bytes of every document that stand in a window which a smaller doc_id holds too: doc_id, text_key, start, end; spans may overlap.

    The passages that are compared are written to the new `folder`, which the result reads."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= WINDOW)
    shared = (texts.select("doc_id", "text").mapInArrow(_anchors(parts), "part int, kind int, hashes binary, docs binary")
              .groupBy(F.when(F.col("kind") < 2, F.col("part")).otherwise(-1 - F.pmod(F.xxhash64("docs"), F.lit(parts)))).applyInArrow(_shared, "doc_id long, hash long"))
    shared = kept_table(shared.groupBy(F.col("doc_id").alias("shared_id")).agg(F.collect_set("hash").alias("shared")), "shared_anchors")
    passages = texts.join(shared, F.col("doc_id") == F.col("shared_id")).select("doc_id", "text_key", "text", "shared")
    passages = kept_table(passages.mapInArrow(_passages, "doc_id long, text_key long, start long, end long, anchor long, passage binary"), "passages", folder)
    open_passages = passages.where("passage is not null")
    size = open_passages.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    groups = max(parts * SORT_GROUPS, 2 * size // GROUP_BYTES)
    frequent = kept_table(frequent_anchors(open_passages, groups), "frequent_anchors")
    sorted_apart = open_passages.join(F.broadcast(frequent), "anchor", "left_anti").select("doc_id", "text_key", "start", "anchor", "passage")
    found = sorted_apart.groupBy(F.pmod("anchor", F.lit(groups))).applyInArrow(_repeats, "doc_id long, text_key long, start long, end long")
    found = found.union(repeated_windows(open_passages.join(F.broadcast(frequent), "anchor", "left_semi")))
    return passages.where("passage is null").select("doc_id", "text_key", "start", "end").union(found)


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row of `docs` without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256.  All texts are judged as they were given.  Null texts are
    empty; rows without doc_id lose nothing and take nothing from others, and
    rows that share a doc_id take nothing from each other."""
    folder = shared_dir(docs.sparkSession, "passages")
    spans = repeated_passages(docs, folder)
    repeats = kept_table(spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("repeats")), "repeats")
    empty_kept_table(docs.sparkSession, folder)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    return joined_by_text(texts, repeats).select("doc_id", "text", "repeats").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages of 50 bytes or more that an earlier document holds."""
    return without_repeats(corpus_table(spark, tables, "documents"))
