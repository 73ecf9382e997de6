"""Vectorised hashing of words and shingles over the bytes of Arrow text columns.

UTF-8 keeps every character beyond ASCII in bytes of 0x80 and above, so words
that are separated by ASCII characters can be cut and lower-cased on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096  # rows of a slice are numbered in 12 bits
HASH_BITS = 52
PRIME = 0x9E3779B97F4A7C15
PRIME_INVERSE = pow(PRIME, -1, 1 << 64)

ASCII = np.arange(256, dtype=np.uint8)
LOWER = np.where((ASCII >= 65) & (ASCII <= 90), ASCII + 32, ASCII).astype(np.uint8)
#: Bytes of words that end at ASCII white space.
SPACED_WORD = ~((ASCII == 32) | ((ASCII >= 9) & (ASCII <= 13)))
#: Bytes of words made of letters, digits and everything beyond ASCII.
LETTER_WORD = ((LOWER >= 97) & (LOWER <= 122)) | ((ASCII >= 48) & (ASCII <= 57)) | (ASCII >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(PRIME))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about `max_bytes` (one longer row stands alone).

    Yields the first row, the run's bytes and the offsets of its rows in them."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
               cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each row; no word crosses rows or a place in `cuts`."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    after[-1:], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span."""
    powers = np.full(len(data) + 1, PRIME, np.uint64)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[:-1], out=sums[1:])
    powers = np.full(len(data) + 1, PRIME_INVERSE, np.uint64)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words of each row."""
    starts, ends, counts = word_spans(data, offsets, word_bytes)
    return span_hashes(LOWER[data], starts, ends), counts


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each place on (none for the last size - 1 places)."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(PRIME) + words[i:i + n]
    return mix(total + np.uint64(size))


def sorted_distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values of `keys` in order; sorts in place."""
    keys.sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return keys[new]


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of word shingles of every row, as sorted (row, hash) keys split in two arrays.

    A row of fewer than `size` words has its whole word sequence as one shingle."""
    words, counts = word_hashes(data, offsets, SPACED_WORD)
    first = np.cumsum(counts) - counts
    rows = np.repeat(np.arange(len(counts)), counts)
    whole = gram_hashes(words, size)
    inside = rows[:len(whole)] == rows[size - 1:]
    found, owner = [whole[inside]], [rows[:len(whole)][inside]]
    for fewer in range(1, size):
        short = np.flatnonzero(counts == fewer)
        total = np.zeros(len(short), np.uint64)
        for i in range(fewer):
            total = total * np.uint64(PRIME) + words[first[short] + i]
        found.append(mix(total + np.uint64(fewer)))
        owner.append(short)
    keys = np.concatenate(owner).astype(np.uint64) << np.uint64(HASH_BITS) | np.concatenate(found) >> np.uint64(64 - HASH_BITS)
    keys = sorted_distinct(keys)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)
