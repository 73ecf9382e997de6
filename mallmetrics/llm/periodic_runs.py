"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one a fixed period
before it.  For every power of two there is a scale, whose blocks of that many
words are searched for in the words behind them: squared differences between a
block and all places of its window come from one number-theoretic transform, in
whole numbers, and are zero where the block stands again.  A run of four periods
or more holds such a block at the scale of its period, so every distance found
is extended to both sides as far as the words agree.  This takes little more
than linear time, however long a text or a period is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallmetrics.llm.hashing import SPACED_WORD, span_hashes, text_slices, word_spans

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: A prime below 2**31 with roots of unity of order 2**27, so blocks may have up to 2**26 words.
MODULUS = 15 * 2**27 + 1
GENERATOR = 31
M = np.uint64(MODULUS)
#: Blocks are transformed together up to so many numbers, which bounds the memory of a task.
STEP_NUMBERS = 1 << 18
SLICE_BYTES = 2 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half, as a column."""
    root = pow(GENERATOR, (MODULUS - 1) // (2 * half), MODULUS)
    root = pow(root, -1, MODULUS) if inverse else root
    powers, size = np.ones(half, np.uint64), 1
    while size < half:
        powers[size:2 * size] = powers[:size] * np.uint64(pow(root, size, MODULUS)) % M
        size *= 2
    return powers[:, None]


def _reduced(x: np.ndarray) -> np.ndarray:
    """`x`, below twice the modulus, less the modulus where it is not below it."""
    return np.minimum(x, x - M)


def _transform(x: np.ndarray) -> None:
    """Transform every column in place; the results come in bit-reversed order."""
    half = len(x) // 2
    while half:
        pairs = x.reshape(-1, 2, half, x.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        differences = (low + M - high) * _roots(half, False) % M
        pairs[:, 0] = _reduced(low + high)
        pairs[:, 1] = differences
        half //= 2


def _transform_back(x: np.ndarray) -> None:
    """Undo `_transform`, in place."""
    half = 1
    while half < len(x):
        pairs = x.reshape(-1, 2, half, x.shape[1])
        low, high = pairs[:, 0], pairs[:, 1] * _roots(half, True) % M
        pairs[:, 1] = _reduced(low + M - high)
        pairs[:, 0] = _reduced(low + high)
        half *= 2
    np.multiply(x, np.uint64(pow(len(x), -1, MODULUS)), out=x)
    np.remainder(x, M, out=x)


def block_repeats(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of `size` words from `starts` on may stand again, `size` to 2 * size - 1 words later.

    Returns starts and distances.  Words are told apart by as many numbers as
    keep all sums below the modulus, so a few places may only look equal; none is missed."""
    numbers = np.concatenate([words % np.uint64(isqrt((MODULUS - 1) // size)), np.zeros(3 * size, np.uint64)])
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, STEP_NUMBERS // (2 * size))
    for first in range(0, len(starts), step):
        at = starts[first:first + step]
        block = np.zeros((2 * size, len(at)), np.uint64)
        block[:size] = numbers[at + np.arange(size)[::-1, None]]
        window = np.zeros_like(block)
        window[1:] = numbers[at + size + np.arange(2 * size - 1)[:, None]]
        squares = np.cumsum(window * window, axis=0)
        squares = squares[size:] - squares[:size] + (block * block).sum(axis=0)
        _transform(block)
        _transform(window)
        product = block * window % M
        _transform_back(product)
        later, which = np.nonzero(squares == np.uint64(2) * product[size:])
        found.append(np.stack([at[which], later + size]))
    return tuple(np.concatenate(found, axis=1))


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many words both have in common from their start on."""
    at, step, n = 0, 64, min(len(one), len(other))
    while at < n:
        end = min(n, at + step)
        differ = one[at:end] != other[at:end]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = end, 2 * step
    return n


def _around(runs: dict[tuple[int, int], int], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End and period of the run that reaches furthest among those from or before each start on (0, 1: none)."""
    known = np.array([(0, 0, 1)] + sorted((start, end, period) for (start, end), period in runs.items()), np.int64)
    furthest = np.maximum.accumulate(known[:, 1])
    which = np.maximum.accumulate(np.where(known[:, 1] == furthest, np.arange(len(known)), 0))
    found = known[which[np.searchsorted(known[:, 0], starts, side="right") - 1]]
    return found[:, 1], found[:, 2]


def runs_of_words(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, period, end) of an array of word hashes in which none is longer than `longest`.

    A run has its smallest period, at least LEAST_PERIODS of them and
    LEAST_WORDS words, and no neighbouring word continues it."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    gap = np.full(len(words), len(words), np.int64)
    gap[order[:-1][same]] = np.diff(order)[same]
    runs, size = {}, 1
    while LEAST_PERIODS * size <= longest:
        # Inside a run every word comes again within one period; blocks with a rarer word need no search.
        # Deep inside a known run, and within it, they stand again after multiples of its period only.
        blocks = np.flatnonzero(gap < 2 * size) * size
        starts, distances = block_repeats(words, blocks[blocks + 3 * size > _around(runs, blocks)[0]], size)
        end, period = _around(runs, starts)
        new = (starts + 3 * distances <= len(words)) & ((starts + distances + size > end) | (distances % period > 0))
        starts, distances = starts[new], distances[new]
        for quarters in (0, 4, 7, 2):  # a few places tell most chance repeats from runs
            at = starts + quarters * distances // 4
            equal = words[at] == words[at + distances]
            starts, distances = starts[equal], distances[equal]
        order = np.lexsort((starts, distances))
        starts, distances = starts[order], distances[order]
        for period in np.unique(distances).tolist():
            here = starts[np.searchsorted(distances, period):np.searchsorted(distances, period, side="right")]
            next_one = 0
            while next_one < len(here):
                at = int(here[next_one])
                after = at + _agreement(words[at:], words[at + period:])
                before = at - _agreement(words[:at][::-1], words[:at + period][::-1])
                if after + period - before >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    runs.setdefault((before, after + period), period)  # a multiple of the period finds the same stretch later
                next_one = max(next_one + 1, int(np.searchsorted(here, after)))
        blocks = len(gap) // 2
        gap, size = np.maximum(gap[:2 * blocks:2], gap[1:2 * blocks:2]), 2 * size
    return sorted((start, period, end) for (start, end), period in runs.items())


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One text for each row: its words (from `starts` to `ends`, `counts` of them), joined by one space."""
    lengths = ends - starts + 1
    stops = np.cumsum(lengths)
    taken = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + lengths, lengths)
    text = np.append(data, np.uint8(32))[taken]
    text[stops - 1] = 32
    bounds = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(counts)])]
    raw = text.tobytes()
    return pa.array([raw[a:max(a, b - 1)] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary()).cast(pa.string())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            starts, ends, counts = word_spans(data, offsets, SPACED_WORD)
            rows = len(counts)
            # Rows stand one behind the other, each with a number of its own at its end that no word equals.
            stops = np.cumsum(counts)
            words = np.insert(span_hashes(data, starts, ends), stops, np.arange(rows, dtype=np.uint64))
            begins = stops - counts + np.arange(rows)
            found = np.array(runs_of_words(words, int(counts.max())), np.int64).reshape(-1, 3)
            row = np.searchsorted(begins, found[:, 0], side="right") - 1
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 1] - row, 1)
            np.add.at(change, found[:, 2] - row, -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.diff(np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], stops])])
            runs = pa.StructArray.from_arrays([pa.array(found[:, 0] - begins[row]), pa.array(found[:, 2] - found[:, 0]), pa.array(found[:, 1])],
                                              ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), runs)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, rows), runs, _collapsed(data, starts[kept], ends[kept], left)],
                                             ["doc_id", "runs", "text"])


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs, and its text with one period left of each.

    Returns for each row of `docs`: doc_id, runs (start and length in words from
    0, period; by start, then period) and text, the words left, joined by one
    space.  Words are separated by ASCII white space, and letter case counts.
    Null and empty texts have no runs and an empty text.  Repeated rows get
    equal results; other columns are not read."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_find, f"doc_id long, runs {RUNS}, text string")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest one, and digests of all runs and of the text left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("fast"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (without_periodic_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.back")).alias("start"), "longest.length", (-F.col("longest.fast")).alias("period"),
                    F.expr("1000 * longest.length div -longest.fast").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
