"""Token ids of a corpus as files of byte-coded blocks.

The files are Parquet, so any file system that Spark writes to can hold them and a
lost task leaves no partial file.  Each row is a block of whole documents:

shard, block   position of the block: file order, then order inside the file
doc_ids        8 bytes for each document (little-endian int64)
lengths        8 bytes for each document: its number of ids
n_tokens       number of ids in the block
ranked         4 bytes for each distinct id of the block, the most frequent first
controls       2 bits for each id, four ids a byte, lowest bits first: bytes of its rank, less one
data           the ranks, little-endian, each in as many bytes as its control says

The ranks come from the block's own counts, so frequent ids take one byte whatever
the language of the block, and every block can be decoded by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripworks.llm.tokens import encoded_texts
from tripworks.operators.enrich import broadcast_if_small

#: A block is closed once it has so many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 19
#: Most blocks whose places are broadcast.
PLACED_BLOCKS = 1_000_000
BLOCK_SCHEMA = ("shard int, block int, doc_ids binary, lengths binary, n_tokens long, ranked binary, controls binary, data binary")

# For each control byte, the sizes of its four numbers.
_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    quads[:len(ranks)] = extra
    controls = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return controls.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The n numbers behind control and data bytes."""
    sizes = _SIZES[np.frombuffer(controls, np.uint8)].reshape(-1)[:n]
    begins = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = padded[begins].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        ranks[longer] |= padded[begins[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _block(shard: int, number: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    joined = np.concatenate(ids)
    counts = np.bincount(joined)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    controls, data = encode_ranks(rank[joined])
    row = {"shard": pa.array([shard], pa.int32()), "block": pa.array([number], pa.int32()), "doc_ids": pa.array([np.array(doc_ids, "<i8").tobytes()]),
           "lengths": pa.array([np.array([len(x) for x in ids], "<i8").tobytes()]), "n_tokens": pa.array([len(joined)], pa.int64()),
           "ranked": pa.array([ranked.astype("<u4").tobytes()]), "controls": pa.array([controls]), "data": pa.array([data])}
    return pa.RecordBatch.from_pydict(row)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every text, in ascending doc_id order, to new files under `path`.

    docs has doc_id and text; other columns are ignored.  Each document ends with `end_id`; a null or empty
    text has that id alone.  Rows that share a doc_id are all written, ordered by text.  Rows without a
    doc_id can't be found again and are left out.  `tokenizer` is a file that every executor can read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoded_texts(tokenizer, batch.column(1), end_id)):
                if held and held + len(tokens) > BLOCK_IDS:
                    yield _block(shard, number, doc_ids, ids)
                    doc_ids, ids, held, number = [], [], 0, number + 1
                doc_ids.append(doc_id)
                ids.append(tokens)
                held += len(tokens)
        if held:
            yield _block(shard, number, doc_ids, ids)

    (docs.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: doc_id, start (number of ids in all documents before it) and ids.

    ids is binary, little-endian unsigned 32-bit numbers.  No files or empty ones give no rows.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each block, without its ids, is enough to number them all.
    places = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        F.col("shard").alias("of"), (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block")
    starts = blocks.select("shard", "block", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("block_start"))
    starts = starts.join(places, F.col("shard") == F.col("of")).select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, n, ranked, controls, data = (batch.column(k)[row].as_py() for k in range(7))
                ids = np.frombuffer(ranked, "<u4")[decode_ranks(controls, data, n)].tobytes()
                ends = np.cumsum(np.frombuffer(lengths, "<i8"))
                begins = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(doc_ids, "<i8")), pa.array(start + begins), pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (blocks.join(broadcast_if_small(starts, PLACED_BLOCKS), ["shard", "block"]).select("start", "doc_ids", "lengths", "n_tokens", "ranked", "controls", "data")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))
