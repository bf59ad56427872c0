"""Packing of token pieces into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, so the plan's size
depends on the sequence length and not on the corpus:

1. Patterns of a few lengths that fill a sequence are enumerated.
2. Non-negative least squares fits how often to repeat each pattern so that the
   patterns together use up the histogram.
3. The repeat counts are rounded down; what remains is packed best fit, again by
   length and repeat count.

Every piece then finds its place from its length and its number among the pieces
of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripworks.llm.text_arrays import few_rows
from tripworks.llm.tokens import encoded_texts
from tripworks.session import checkpoint_root

#: Pieces of one length are numbered in groups of about this size.
NUMBERED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids into pieces of `capacity` at most: doc_id, piece, start, length, ids.

    Only longer documents are cut, and only their last piece is shorter.  A document ends with `end_id`; a
    null or empty text has that id alone.  ids is binary, little-endian unsigned 32-bit numbers.  Other columns of docs
    are ignored; rows that share a doc_id, or have none, each give their own pieces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = [(doc_id, start // capacity, start, len(tokens[start:start + capacity]), tokens[start:start + capacity].astype("<u4").tobytes())
                    for doc_id, tokens in zip(batch.column(0).to_pylist(), encoded_texts(tokenizer, batch.column(1), end_id))
                    for start in range(0, len(tokens), capacity)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to four of the lengths that fill a sequence or nearly so; rows of lengths, padded with 0."""
    def largest(limit: np.ndarray) -> np.ndarray:
        at = np.searchsorted(lengths, limit, "right") - 1
        return np.where(at >= 0, lengths[np.maximum(at, 0)], 0)

    first = lengths
    rest = capacity - first
    rows = [np.stack([first, largest(rest), 0 * first, 0 * first], 1)]
    for share in (0.5, 0.35, 0.2, 0.1):
        second = largest((rest * share).astype(np.int64))
        third = largest(rest - second)
        rows.append(np.stack([first, second, third, largest(rest - second - third)], 1))
    return np.unique(np.sort(np.concatenate(rows), axis=1)[:, ::-1], axis=0)


def _repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative x that brings the lengths used by x repeats of the patterns close to the histogram.

    Projected gradient steps with momentum on the squared difference.
    """
    used = np.where(patterns > 0, patterns, len(histogram))  # the last place takes the padding
    wanted = np.append(histogram, 0.0)

    def total(x: np.ndarray) -> np.ndarray:
        sums = np.bincount(used.ravel(), np.repeat(x, patterns.shape[1]), len(histogram) + 1)
        sums[-1] = 0
        return sums

    # The largest eigenvalue of the normal matrix is at most the largest sum of a row.
    step = 1.0 / max(1.0, float((total(np.ones(len(patterns))))[used].sum(axis=1).max()))
    x = ahead = np.zeros(len(patterns))
    for k in range(rounds):
        gap = total(ahead) - wanted
        gap[-1] = 0
        after = np.maximum(0.0, ahead - step * gap[used].sum(axis=1))
        ahead = after + k / (k + 3) * (after - x)
        x = after
    return x


def packing_plan(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence, repeats) so that all pieces are used exactly; histogram[n] counts those of length n."""
    left = histogram.astype(np.int64).copy()
    plan = []

    def take(pattern: tuple[int, ...], most: int | None = None) -> None:
        sizes, times = np.unique(pattern, return_counts=True)
        repeats = int((left[sizes] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats > 0:
            left[sizes] -= repeats * times
            plan.append((pattern, repeats))

    take((capacity,))
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = _patterns(lengths, capacity)
        patterns = patterns[patterns.sum(axis=1) == capacity]
        if len(patterns):
            fitted = _repeat_counts(patterns, left.astype(float))
            for k in np.argsort(-fitted, kind="stable"):
                if fitted[k] < 1:
                    break
                take(tuple(int(n) for n in patterns[k] if n), int(fitted[k]))
    # What rounding leaves: the longest piece that remains, then always the longest that still fits.
    while len(lengths := np.flatnonzero(left)):
        pattern, room = [], capacity
        spare = left.copy()
        while len(fits := lengths[lengths <= room]):
            fits = fits[spare[fits] > 0]
            if not len(fits):
                break
            pattern.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= pattern[-1]
        take(tuple(pattern))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a place: its columns with sequence_id and offset.

    pieces has length (1 to `capacity`), doc_id and piece; other columns stay.  Sequences are numbered from 0 and have no
    gaps from offset 0 on.  The pieces are written to the checkpoint folder first, so select only what the
    result needs.  No pieces give an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counted = pieces.groupBy("length").count().collect()  # one row for each length
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counted:
        histogram[length] = n
    places, next_sequence = [], 0
    number = np.zeros(capacity + 1, np.int64)
    for pattern, repeats in packing_plan(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append((length, number[length], next_sequence, offset))
            number[length] += repeats
            offset += length
        next_sequence += repeats
    # length and number in one sortable value; fewer than 2**48 pieces of a length.
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    # A common length is numbered in several groups, each after the ones before it.
    groups = max(1, math.ceil(int(histogram.sum()) / NUMBERED_TOGETHER))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = dealt.groupBy("length", "_group").agg(F.count("*").alias("n")).select(
        "length", "_group", (F.sum("n").over(Window.partitionBy("length").orderBy("_group")) - F.col("n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("_inside", inside - 1).join(before, ["length", "_group"]).withColumn("_number", F.col("_before") + F.col("_inside"))
    numbered = numbered.select(*pieces.columns, "_number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy()
            row = table[np.searchsorted(keys, (batch.column("length").to_numpy().astype(np.int64) << 48) + number, "right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = numbered.drop("_number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)
