"""Shards of a document table that can be rebalanced by moving little data.

Documents hash into a fixed number of virtual slots, and a small table maps the slots to
shards.  The map is made from the bytes in each slot, so that all shards hold nearly the same.
To rebalance, or to add or remove shards, some slots get another shard in a new version of the map, and only
their documents are written again.

Layout below a path, all Parquet:

rows/batch=B/shard=K    documents; B names the write that made the files
map/version=V           slot, shard, batch that holds the slot's documents, and their number and bytes
columns                 an empty table with the documents' columns

Files are never changed.  A version counts once its map is written, so a write that fails leaves the
last version as it was, and every older version can still be read.
"""

from __future__ import annotations

import heapq
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripworks.sources.tables import read_folder

SLOTS = 1 << 14
#: What a document takes beside its text.
DOCUMENT_BYTES = 16
MAP_SCHEMA = "slot int, shard int, batch string, documents long, bytes long"
#: Shards whose sizes differ by less than this share of the mean are left as they are.
TOLERANCE = 0.001


def slot_of(slots: int):
    """The virtual slot of a document: by its doc_id, or by its text where it has none."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots)).cast("int")


def document_bytes():
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + DOCUMENT_BYTES


def edited_map(sizes: np.ndarray, shards: int, owners: np.ndarray | None = None) -> np.ndarray:
    """The shard of each slot, given the slots' bytes and their shards until now.

    Slots without a shard, or of one that is gone, go to the lightest shards, the largest slots first.  Then the
    heaviest shard hands slots to the lightest as long as that brings them closer.
    """
    owners = np.full(len(sizes), -1) if owners is None else np.where(owners < shards, owners, -1)
    weights = sizes.astype(np.int64) + 1  # empty slots are spread as well
    loads = np.bincount(owners[owners >= 0], weights[owners >= 0], shards).astype(np.int64)
    lightest = [(int(load), shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    for slot in sorted(np.flatnonzero(owners < 0).tolist(), key=lambda k: (-weights[k], k)):
        load, shard = lightest[0]
        owners[slot], loads[shard] = shard, load + weights[slot]
        heapq.heapreplace(lightest, (int(loads[shard]), shard))
    while True:
        heavy, light = int(loads.argmax()), int(loads.argmin())
        gap = loads[heavy] - loads[light]
        own = np.flatnonzero(owners == heavy)
        own = own[weights[own] < gap]
        if gap <= TOLERANCE * loads.mean() or not len(own):
            return owners
        slot = own[np.abs(weights[own] - gap / 2).argmin()]
        owners[slot] = light
        loads[heavy] -= weights[slot]
        loads[light] += weights[slot]


def shard_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A version of the slot map, the latest if none is given, with its version; no rows before the first write."""
    maps = read_folder(spark, f"{path}/map", spark.createDataFrame([], f"{MAP_SCHEMA}, version int").schema)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == F.lit(version))


def _write(docs: DataFrame, path: str, owners: np.ndarray, batch: str) -> None:
    """Write documents, which have a column slot, below their shards."""
    owner = docs.sparkSession.createDataFrame([(k, int(shard)) for k, shard in enumerate(owners)], "slot int, shard int")
    # Rebalancing splits a large shard over several files and joins small ones.
    (docs.join(F.broadcast(owner), "slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(f"{path}/rows/batch={batch}"))


def _write_map(spark: SparkSession, path: str, version: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/map/version={version}")


def write_shards(docs: DataFrame, path: str, shards: int, slots: int = SLOTS) -> None:
    """Write docs as version 1 under a new path, in shards 0 to `shards` - 1 of nearly equal bytes.

    docs has doc_id and text; its other columns are kept, except for older ones named slot, shard or batch.  Rows
    with the same doc_id share a slot.  A null text takes 16 bytes, as an empty one does.
    """
    dealt = docs.drop("slot", "shard", "batch").withColumn("slot", slot_of(slots))
    counts = np.zeros((slots, 2), np.int64)
    for slot, *found in dealt.groupBy("slot").agg(F.count("*"), F.sum(document_bytes())).collect():  # one row for each slot
        counts[slot] = found
    owners, batch = edited_map(counts[:, 1], shards), uuid.uuid4().hex
    dealt.limit(0).write.parquet(f"{path}/columns")
    _write(dealt, path, owners, batch)
    _write_map(docs.sparkSession, path, 1, [(k, int(owners[k]), batch, *counts[k].tolist()) for k in range(slots)])


def rebalance_shards(spark: SparkSession, path: str, shards: int) -> int:
    """Write a new version with so many shards of nearly equal bytes, and return how many slots moved."""
    old = sorted(shard_map(spark, path).collect())  # one row for each slot
    owners = edited_map(np.array([row.bytes for row in old]), shards, np.array([row.shard for row in old]))
    moved = [row.slot for row in old if owners[row.slot] != row.shard]
    batch = uuid.uuid4().hex
    if moved:
        chosen = spark.createDataFrame([(slot,) for slot in moved], "slot int")
        _write(read_shards(spark, path).drop("shard").join(F.broadcast(chosen), "slot", "left_semi"), path, owners, batch)
    _write_map(spark, path, old[0].version + 1, [(row.slot, int(owners[row.slot]), batch if owners[row.slot] != row.shard else row.batch, row.documents, row.bytes) for row in old])
    return len(moved)


def read_shards(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The documents of a version with their slot and shard."""
    places = shard_map(spark, path, version).select("slot", "shard", "batch")
    rows = read_folder(spark, f"{path}/rows", spark.read.parquet(f"{path}/columns").schema.add("batch", "string").add("shard", "integer"))
    return rows.join(F.broadcast(places), ["slot", "shard", "batch"]).drop("batch")


def with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add place, the number of each document within its shard, from 0 on without gaps.

    docs are rows of `read_shards`, of which only the columns needed should be left, and places is the `shard_map` of their version.
    Documents are numbered by slot, then by doc_id; those with the same doc_id in any order.
    """
    before = Window.partitionBy("shard").orderBy("slot")
    starts = places.select("slot", (F.sum("documents").over(before) - F.col("documents")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id")) - 1
    return docs.withColumn("place", within).join(F.broadcast(starts), "slot").withColumn("place", F.col("_start") + F.col("place")).drop("_start")
