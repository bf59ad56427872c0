"""Word and shingle hashes of Arrow text columns, computed with whole-array numpy operations.

Words are the maximal runs of characters other than space and the control
characters 9 to 13; A-Z count as lower case.  Both rules act on single bytes of
UTF-8, so the text is never decoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Rows of a batch that are worked on together; Spark sends 10,000 at a time, whatever the length of their texts.
ROWS = 200
#: Bytes of text whose shingles are made at a time; the temporary arrays take about 40 times as much.
SHINGLED_BYTES = 1 << 17

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


_EXACT_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES = _EXACT_BYTES.copy()
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept between batches."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each row begins, null rows being empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few at a time, so that what is made from them stays small.  Nothing is copied."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def text_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole rows of about `limit` bytes, so that temporary arrays stay small."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; a word never reaches over an offset."""
    inside = ~_SEPARATOR[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, same_case: bool = True) -> np.ndarray:
    """A hash of the bytes between each start and end; A-Z count as lower case if `same_case`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTES if same_case else _EXACT_BYTES)[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and byte lengths of all words in order, and for each row the position of its first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), ends - starts, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its `width`-word shingles.

    A row with fewer words has one shingle, the whole sequence; one without words has none.  The first six bits
    of a hash fall with the shingle's length, so the longest shingles, which are mostly the rarest, come first.
    """
    factors = [np.uint64(pow(_MULTIPLIER, 2 * k + 3, 2**64)) for k in range(width)]
    for _, data, offsets in text_slices(column, SHINGLED_BYTES):
        words, lengths, first = word_hashes(data, offsets)
        shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k, factor in enumerate(factors):
            shingles += words[k:k + len(shingles)] * factor
        upto = np.concatenate(([0], np.cumsum(lengths)))
        longest = np.uint64(63) - np.minimum(63, upto[width:] - upto[:-width]).astype(np.uint64) if len(shingles) else shingles
        shingles = mix(shingles) >> np.uint64(6) | longest << np.uint64(58)
        for begin, end in zip(first[:-1], first[1:]):
            if end - begin >= width:
                yield np.unique(shingles[begin:end - width + 1])
            elif end > begin:
                short = np.uint64(end - begin) + (words[begin:end] * np.array(factors[:end - begin])).sum(dtype=np.uint64)
                yield mix(np.array([short]))
            else:
                yield np.zeros(0, np.uint64)
