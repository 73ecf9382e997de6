"""Packing tokenised documents into training sequences of a fixed length.

How many pieces there are of each length is all that best fit needs to know:
the packing is planned on that histogram, which is no larger than the sequence
length, and every piece then takes a planned place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.llm.hashing import LOWER, SPACED_WORD, span_hashes, text_slices, word_spans
from mallmetrics.llm.tables import corpus_table, kept_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose tokens a process remembers before it starts anew.
REMEMBERED_WORDS = 1 << 17
#: Texts are tokenised in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20
#: Pieces of one length are ranked in so many groups, so that a frequent length is no burden for one task.
RANK_GROUPS = 64


#: Punctuation that never joins the tokens of a letter before it.
STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
LETTERS = (LOWER >= 97) & (LOWER <= 122)


class WordTokens:
    """Token ids of texts, through a memory of the ids of every word.

    For lower-casing BPE tokenizers with word ends: they drop white space and
    split before punctuation.  Plain words, which are most, go to the
    tokenizer's model many at a time; all others through the whole tokenizer."""

    def __init__(self, tokenizer_json: str):
        # A task has one core; more threads would each hold memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        # Byte-level models write each byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.characters = dict(zip(shown + hidden, shown + [256 + i for i in range(len(hidden))]))
        self.clear()

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        plain = np.fromiter((w.isalpha() and (w.isascii() or max(w) <= "\xff") for w in words), bool, len(words))
        simple = [words[i].lower().encode().decode("latin-1").translate(self.characters) for i in np.flatnonzero(plain)]
        runs = [" ".join(simple[i:i + 500]) for i in range(0, len(simple), 500)]
        parts = [np.array(e.ids, np.uint32) for e in self.plain.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.concatenate(parts or [np.zeros(0, np.uint32)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        others = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in np.flatnonzero(~plain)], add_special_tokens=False)]
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(ends, prepend=0)
        lengths[~plain] = [len(x) for x in others]
        owner = np.repeat(plain, lengths)
        out = np.empty(len(owner), np.uint32)
        out[owner] = ids
        out[~owner] = [t for x in others for t in x]
        return out, lengths

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.starts, self.ids, self.size = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)], 0

    def of_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows of a slice, and the number of ids of each row."""
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are written in lower case only
            data = LOWER[data]
            raw = data.tobytes()
        starts, ends, counts = word_spans(data, offsets, SPACED_WORD, np.flatnonzero(LETTERS[data[:-1]] & STOPS[data[1:]]) + 1)
        hashes = span_hashes(data, starts, ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        new_name = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=new_name[1:])
        names, first, which = hashes[new_name], order[new_name], np.empty(len(order), np.int64)
        which[order] = np.cumsum(new_name) - 1
        if len(self.places) > REMEMBERED_WORDS:
            self.clear()
        names = names.tolist()
        new = [i for i, name in enumerate(names) if name not in self.places]
        if new:
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found, lengths = self.encode(words)
            self.places.update(zip([names[i] for i in new], range(len(self.places), len(self.places) + len(new))))
            self.starts.append(self.size + np.cumsum(lengths))
            self.ids.append(found)
            self.size += len(found)
            self.starts, self.ids = [np.concatenate(self.starts)], [np.concatenate(self.ids)]
        place = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))[which]
        begin = self.starts[0][place]
        length = self.starts[0][place + 1] - begin
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[0][np.arange(total[-1]) + np.repeat(begin - total[:-1], length)]
        words = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[words])


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One tokenizer, with its memory of words, for all tasks that a process runs one after the other."""
    return WordTokens(tokenizer_json)


def _pieces(tokenizer_json: str, limit: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                ids, counts = tokens.of_slice(data, offsets)
                rows, piece, start, length, crc, at = [], [], [], [], [], 0
                for row, n in enumerate(counts.tolist()):
                    own = np.append(ids[at:at + n], np.uint32(END_OF_TEXT)).astype("<u4")
                    at += n
                    for k, s in enumerate(range(0, n + 1, limit)):
                        part = own[s:s + limit]
                        rows.append(row), piece.append(k), start.append(s), length.append(len(part)), crc.append(zlib.crc32(part.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(counts)).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return pieces


def token_pieces(docs: DataFrame, tokenizer_json: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every document and an end token, cut only where a document is longer than `limit`.

    Returns doc_id, piece, start, length, ids_crc32; a null or empty text is its end token alone."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_pieces(tokenizer_json, limit), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place pieces, longest first, each into the fullest sequence with room for it.

    `histogram`: number of pieces by length.  Sequences that are equally full are
    handled together.  Each returned run (length, first_rank, end_rank, sequence,
    each, offset) gives the pieces of that length and rank (from 0) the places
    offset, offset + length, ... in `each` places of every sequence from `sequence` on."""
    runs, open_by_room, rooms, sequences = [], {}, [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_by_room[room].pop()
            else:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = room // length
            full, rest = divmod(min(left, count * each), each)
            runs.append((length, rank, rank + full * each + rest, first, each, capacity - room))
            changes = [(room - each * length, first, full), (room - rest * length, first + full, 1 if rest else 0),
                       (room, first + full + (rest > 0), count - full - (rest > 0))]
            for new_room, new_first, new_count in changes:
                if new_count and new_room:
                    if not open_by_room.get(new_room):
                        open_by_room[new_room] = []
                        if new_room not in rooms:
                            insort(rooms, new_room)
                    open_by_room[new_room].append((new_first, new_count))
            if room in open_by_room and not open_by_room[room]:
                del open_by_room[room]
                rooms.remove(room)
            placed = full * each + rest
            rank, left = rank + placed, left - placed
    return runs


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of all documents into few sequences of at most `capacity` tokens.

    Returns for each piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset, its place in the sequence; sequences have no gaps.  Repeated
    rows are packed once each; an empty table gives no sequences."""
    pieces = kept_table(token_pieces(docs, tokenizer_json, capacity), "pieces")
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)).alias("rank_group")
    pieces = pieces.select("*", group)
    counts = kept_table(pieces.groupBy("length", "rank_group").count(), "length_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(best_fit_plan(histogram, capacity),
                                             "length long, first_rank long, end_rank long, sequence long, each long, offset long")
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "rank_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_group = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(in_group) - 1).join(before, ["length", "rank_group"])
              .withColumn("rank", F.col("nth") + F.col("before")))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(plan, "length").where("rank >= first_rank and rank < end_rank").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's file as text, from `folder` or else from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(corpus_table(spark, tables, "documents"), read_tokenizer())
