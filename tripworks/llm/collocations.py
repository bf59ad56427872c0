"""Collocations: phrases whose words stand together far more often than chance has it.

Frequent phrases are found by dynamic itemset counting.  The corpus is dealt into shards
that are scanned in a circle.  Single words are counted from the first shard on; a longer phrase
is activated as soon as the phrases without its first and without its last word have both
reached the threshold, counts from the next shard on, and is done after one full circle.
So phrases of all lengths are counted in the same scans.

While scanning, each phrase is counted in two of a fixed number of cells, by its hash, and has reached the
threshold once both have.  Cells that several phrases share may do so early, never late, so no frequent
phrase is missed.  One last scan counts the phrases that reached it by their words, which makes all results exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tripworks.llm.text_arrays import span_hashes, text_slices, word_spans
from tripworks.session import run_folder

#: Cells that travel together in one row.
CHUNK = 1 << 16
#: Bytes of text whose words are counted together.
SLICE = 1 << 22
#: Phrases that a task sums up before it hands them on.
HELD = 1_000_000
NEVER = 255

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SPREADS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Characters that end a piece of text: . , ; : ! ? and the controls 10 to 13.
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(words, bytes, starts, ends, rows) of slices of a batch of lang and text.

    A word is a hash of its language and letters.  Its lowest bit tells whether it continues the piece of
    the word before it.
    """
    langs = batch.column(0).dictionary_encode()
    seeds = np.array([_language_hash(lang) for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    for row, data, offsets in text_slices(batch.column(1), SLICE):
        stops = _STOPS[data]
        data = np.where(stops, np.uint8(0x20), data)
        starts, ends = word_spans(data, offsets)
        if not len(starts):
            continue
        rows = np.searchsorted(offsets, starts, "right") - 1
        before = np.cumsum(stops)[starts]
        continues = np.concatenate(([False], (before[1:] == before[:-1]) & (rows[1:] == rows[:-1])))
        words = (span_hashes(data, starts, ends) ^ seeds[row + rows]) & ~np.uint64(1) | continues.astype(np.uint64)
        yield words, data, starts, ends, row + rows


def _phrases(words: np.ndarray, longest: int, cells: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each length: (length, hash, both cells, within one piece) of the phrases that begin at each word.

    Phrases of the longest length have the last eighth of the cells to themselves.
    """
    continues, values = (words & np.uint64(1)).astype(bool), words | np.uint64(1)
    joined, whole, half = values, np.ones(len(words), bool), np.uint64(32)
    for length in range(1, longest + 1):
        if length > 1:
            joined = joined[:-1] * _FACTOR + values[length - 1:]
            whole = whole[:-1] & continues[length - 1:]
        first, room = (cells - cells // 8, cells // 8) if length == longest else (0, cells - cells // 8)
        yield length, joined, [((joined * spread >> half) * np.uint64(room) >> half).astype(np.int64) + first for spread in _SPREADS], whole


def _reached(table: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    return np.maximum(table[places[0]], table[places[1]])


def _later(reached: np.ndarray) -> np.ndarray:
    """When both the phrase at a word and the one at the next word had reached the threshold."""
    return np.maximum(reached[:-1], reached[1:])


def _frequent_cells(staged: str, docs: DataFrame, threshold: int, longest: int, shards: int, cells: int) -> np.ndarray:
    """For each cell the scan after which it had reached the threshold, or NEVER."""
    spark = docs.sparkSession
    top = min(threshold, 255 if threshold < 256 else 65_535)
    kind = np.uint8 if threshold < 256 else np.uint16
    seen, reached = np.zeros(cells, kind), np.full(cells, NEVER, np.uint8)

    def count(step: int, known) -> DataFrame:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, table = np.zeros(cells, kind), known.value
            for batch in batches:
                for row in batch.column(0):
                    before = None
                    for length, _, places, whole in _phrases(np.frombuffer(row.as_py(), np.uint64), longest, cells):
                        if length == 1:
                            active = whole & (step < shards)
                        else:
                            since = _later(before)
                            active = whole & (since < step) & (since.astype(np.int16) >= step - shards)
                        # A cell that has reached the threshold needs no further counts.
                        counted, n = np.unique(np.concatenate([place[active & (table[place] == NEVER)] for place in places]), return_counts=True)
                        found[counted] = np.minimum(found[counted] + n, top)
                        before = _reached(table, places)
            places = np.flatnonzero(found)
            cuts = np.searchsorted(places, np.arange(0, cells + CHUNK, CHUNK))
            some = np.flatnonzero(np.diff(cuts))
            parts = [places[cuts[k]:cuts[k + 1]] for k in some]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([(part % CHUNK).astype(np.uint16).tobytes() for part in parts], pa.binary()),
                                              pa.array([found[part].tobytes() for part in parts], pa.binary())], ["chunk", "places", "counts"])

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for chunk, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                    mine = sums.setdefault(chunk, np.zeros(CHUNK, kind))
                    places = np.frombuffer(places, np.uint16)
                    mine[places] = np.minimum(mine[places] + np.frombuffer(counts, kind).astype(np.int64), top)
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["chunk", "counts"])

        shard = spark.read.schema("words binary, shard int").parquet(staged).where(F.col("shard") == step % shards).select("words")
        return shard.mapInArrow(partial, "chunk int, places binary, counts binary").repartition("chunk").mapInArrow(total, "chunk int, counts binary")

    step, latest = 0, -1
    while step < shards or step <= latest + shards:
        known = spark.sparkContext.broadcast(reached)
        for chunk, counts in count(step, known).collect():  # one number for each cell
            part = slice(chunk * CHUNK, min(cells, (chunk + 1) * CHUNK))
            seen[part] = np.minimum(seen[part] + np.frombuffer(counts, kind)[:part.stop - part.start].astype(np.int64), top)
            new = part.start + np.flatnonzero((seen[part] >= top) & (reached[part] == NEVER))
            reached[new] = step
            if len(new) and new[0] < cells - cells // 8:  # the longest phrases activate no others
                latest = step
        known.destroy()
        step += 1
    return reached


class _Tally:
    """Counts of the phrases that a task has seen, by their hash."""

    def __init__(self) -> None:
        self.keys, self.rows, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.names: list[pa.RecordBatch] = []

    def add(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Add n to each of the distinct keys.  Returns where they are new; `names` must get those, in this order."""
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        self.counts[self.rows[at[known]]] += n[known]
        new = np.flatnonzero(~known)
        # Both lists of keys are sorted, so the new ones go straight to their places.
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.rows = np.insert(self.rows, at[new], len(self.counts) + np.arange(len(new)))
        self.counts = np.concatenate([self.counts, n[new]])
        return new

    def batches(self) -> Iterator[pa.RecordBatch]:
        begin = 0
        for names in self.names:
            yield pa.RecordBatch.from_arrays([*names.columns, pa.array(self.counts[begin:begin + len(names)])], ["lang", "phrase", "n"])
            begin += len(names)


def _partial_counts(texts: DataFrame, known: Broadcast, longest: int, cells: int) -> DataFrame:
    """(lang, phrase, n) of the phrases whose cells have reached the threshold, still to be summed up.

    Every task hands on each phrase once, or again after `HELD` others.  There are as many tasks as cores, however many parts the texts have,
    so these rows grow with the phrases only and not also with the parts.
    """
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, tally, totals = known.value, _Tally(), Counter()
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for words, data, starts, ends, rows in _words(batch):
                text, before = data.tobytes().lower(), None
                for length, joined, places, whole in _phrases(words, longest, cells):
                    own = _reached(table, places)
                    kept = np.flatnonzero(whole & (own != NEVER) & (length == 1 or _later(before) != NEVER))
                    keys, first, n = np.unique(joined[kept], return_index=True, return_counts=True)
                    first, before = kept[first[tally.add(keys, n)]], own
                    phrases = [b" ".join(text[a:b].split()).decode(errors="replace") for a, b in zip(starts[first].tolist(), ends[first + length - 1].tolist())]
                    tally.names.append(pa.RecordBatch.from_arrays([pa.array([langs[row] for row in rows[first].tolist()], pa.string()), pa.array(phrases, pa.string())], ["lang", "phrase"]))
                for row, n in zip(*(x.tolist() for x in np.unique(rows, return_counts=True))):
                    totals[langs[row]] += n
                if len(tally.counts) >= HELD:
                    yield from tally.batches()
                    tally = _Tally()
        yield from tally.batches()
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), pa.array([""] * len(totals), pa.string()), pa.array(totals.values(), pa.int64())], ["lang", "phrase", "n"])

    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(exact, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, threshold: int = 100, longest: int = 5, shards: int = 4, cells: int = 1 << 25) -> DataFrame:
    """(lang, phrase, n) of all phrases of 1 to `longest` words that occur `threshold` times or more in a language.

    The empty phrase stands for all words of the language.  docs has lang (null counts as `und`) and text; other columns are
    ignored, and null or empty texts and an empty table add nothing.  A-Z count as lower case.  Words end at spaces and
    tabs, and no phrase reaches over . , ; : ! ? or a line's end.

    Every Python worker holds one byte for each cell, and so do the driver and the tasks that count.  With fewer
    cells than a twentieth of all words, few phrases can be told apart early and the last scan counts most of
    them; the result stays the same.
    """
    folder = run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for words, *_ in _words(batch):
                yield pa.RecordBatch.from_arrays([pa.array([words.tobytes()]), pa.array([number % shards], pa.int32())], ["words", "shard"])
                number += 1

    texts.mapInArrow(stage, "words binary, shard int").write.partitionBy("shard").parquet(f"{folder}/words")
    known = docs.sparkSession.sparkContext.broadcast(_frequent_cells(f"{folder}/words", docs, threshold, longest, shards, cells))
    counted = _partial_counts(texts, known, longest, cells).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counted.where((F.col("n") >= threshold) | (F.col("phrase") == "")).write.parquet(f"{folder}/counts")
    known.destroy()
    return docs.sparkSession.read.schema("lang string, phrase string, n long").parquet(f"{folder}/counts")


def _wide(column: str, digits: int):
    return F.col(column).cast(f"decimal({digits},0)")


def mine_collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2000, **counting) -> DataFrame:
    """The `top` collocations of each language: lang, rank (from 1), phrase, a, l, r, n, score.

    a counts the phrase, l and r its two parts, n all words of the language; the score is 1000 * a * n / (l * r), rounded down,
    at the cut where it is lowest (of equal cuts the first).  A phrase within a longer one that is just as frequent
    is left out.  Ties go to the more frequent phrase, then to the first in byte order.  `counting` goes to `phrase_counts`,
    which tells how odd rows count.
    """
    counts = phrase_counts(docs, threshold, longest, **counting)
    known = counts.where("phrase != ''")
    words = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    # A phrase within a longer one of the same count is also within one that has a single word more.
    longer = words.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        F.expr("array_join(slice(words, 1, size(words) - 1), ' ')"), F.expr("array_join(slice(words, 2, size(words) - 1), ' ')"))).alias("phrase"))
    cuts = words.join(longer, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"), F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(counts.where("phrase = ''").select("lang", "n"), "lang"))
    cuts = cuts.withColumn("above", (_wide("a", 15) * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)") * _wide("n", 18)).withColumn("below", _wide("l", 18) * _wide("r", 18))
    scored = cuts.withColumn("score", F.expr("CAST(above div below AS BIGINT)")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    scored = scored.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part are enough to find the best of all.
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
