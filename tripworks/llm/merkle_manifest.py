"""A manifest of hashes that proves which documents a dataset held.

Each document is a leaf.  Up to eight neighbours hash into their parent until one node is left:
first within each language, then over the languages.  With a document's siblings on the way up, anyone can
recompute the root, and any change to the document shows.

A tree is stored as blocks, aligned subtrees of 4,096 leaves, whose roots are the leaves of the next layer of
blocks.  Inside a block the nodes lie in van Emde Boas order: the tree is cut at half its height, the
upper part comes first and the lower subtrees follow, each laid out in the same way.  So a node's address follows from
its depth and number alone, and a walk from leaf to root touches few places whatever the page size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, StructType

from tripworks.operators.enrich import broadcast_if_small

FAN = 8
#: Levels of runs in a full block.
HEIGHT = 4
BLOCK = FAN**HEIGHT
#: Most ranges whose offsets are broadcast.
RANGES = 1_000_000


@functools.cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each depth of a full tree, the addresses of its nodes in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    above = levels // 2
    upper, lower = addresses(above), addresses(levels - above)
    sizes = [sum(map(len, part)) for part in (upper, lower)]
    roots = sizes[0] + sizes[1] * np.arange(FAN**above)
    return [*upper, *((roots[:, None] + part).ravel() for part in lower)]


def leaf_digest(columns: list[str | Column]) -> Column:
    """Hex digest of a row: every value with its length in bytes before it, or `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _height(leaves: int) -> int:
    """Levels of runs until one node is left."""
    height = 0
    while FAN**height < leaves:
        height += 1
    return height


def build_block(leaves: list[str], height: int) -> bytes:
    """All nodes of a block in van Emde Boas order, each as 64 hex characters; what follows the last node is left out."""
    places = addresses(height + 1)
    nodes = np.zeros(sum(map(len, places)), "S64")
    level, end = np.array(leaves, "S64"), 0
    for depth in range(height, -1, -1):
        at = places[depth][:len(level)]
        nodes[at] = level
        end = max(end, int(at.max()) + 1)
        joined = level.tobytes()
        level = np.array([sha256(joined[k:k + 64 * FAN]).hexdigest() for k in range(0, len(joined), 64 * FAN)] if depth else [], "S64")
    return nodes[:end].tobytes()


def block_paths(nodes: bytes, leaves: int, height: int) -> tuple[list[list[str]], list[list[str]]]:
    """For each leaf and level, the siblings to its left and those to its right, joined."""
    stored, places = np.frombuffer(nodes, "S64"), addresses(height + 1)
    lefts, rights, n = [], [], leaves
    for depth in range(height, 0, -1):
        text = stored[places[depth][:n]].tobytes().decode()
        runs = [text[k:k + 64 * FAN] for k in range(0, len(text), 64 * FAN)]
        lefts.append([runs[k // FAN][:64 * (k % FAN)] for k in range(n)])
        rights.append([runs[k // FAN][64 * (k % FAN + 1):] for k in range(n)])
        n = len(runs)
    return tuple([[side[level][leaf // FAN**level] for level in range(height)] for leaf in range(leaves)] for side in (lefts, rights))


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write rows in order within their tree; each gets number, its place there, and total, the tree's rows."""
    # Each task holds a range of the rows.  A row's position in its task and the counts of earlier tasks give its number.
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path).withColumn("task", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole, before = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("task")
    starts = counts.select("tree", "task", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return rows.join(broadcast_if_small(starts, RANGES), ["tree", "task"]).withColumn("number", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _build(leaves: DataFrame, kept: list[str], path: str) -> list[DataFrame]:
    """The layers of blocks over numbered leaves, lowest first; the columns `kept` of the leaves stay in their blocks."""
    layers = []
    most = leaves.agg(F.max("total")).first()[0] or 0
    rows = leaves.select("tree", "number", "total", "digest", F.struct(F.lit(0).alias("_"), *kept).alias("kept"))
    while True:
        schema = StructType.fromDDL("tree string, block long, total long, leaves int, height int, nodes binary, root string").add("kept", ArrayType(rows.schema["kept"].dataType))

        def build(table: pa.Table) -> pa.Table:
            table = table.sort_by("number").combine_chunks()
            tree, number, total = (table.column(name)[0].as_py() for name in ("tree", "number", "total"))
            height = HEIGHT if total > BLOCK else _height(total)
            nodes = build_block(table.column("digest").to_pylist(), height)
            kept = table.column("kept").combine_chunks()
            kept = kept.chunk(0) if isinstance(kept, pa.ChunkedArray) else kept
            return pa.table({"tree": pa.array([tree], pa.string()), "block": pa.array([number // BLOCK], pa.int64()), "total": pa.array([total], pa.int64()),
                             "leaves": pa.array([len(table)], pa.int32()), "height": pa.array([height], pa.int32()), "nodes": pa.array([nodes], pa.binary()),
                             "root": [nodes[:64].decode()], "kept": pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), kept)})

        place = f"{path}/layer={len(layers)}"
        rows.withColumn("block", F.floor(F.col("number") / BLOCK)).groupBy("tree", "block").applyInArrow(build, schema).write.parquet(place)
        layers.append(leaves.sparkSession.read.schema(schema).parquet(place))
        if most <= BLOCK:
            return layers
        most = -(-most // BLOCK)
        rows = layers[-1].where(F.col("total") > BLOCK).select("tree", F.col("block").alias("number"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("digest"),
                                                               F.struct(F.lit(0).alias("_")).alias("kept"))


def _descend(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves' kept columns with their siblings (left and right of each level up) and what `tops` has for their tree.

    tops has tree, the siblings above the tree's root (lefts, rights) and ends, a struct that is passed down.
    """
    above = None
    for layer in range(len(layers) - 1, -1, -1):
        blocks = layers[layer]
        # A tree that ends in this layer gets what lies above it; the others' blocks are leaves of the layer above.
        here = blocks.where(F.col("total") <= BLOCK).select("tree", F.lit(0).cast("long").alias("block")).join(tops, "tree")
        above = here if above is None else here.unionByName(above.select("tree", F.col("number").alias("block"), "lefts", "rights", "ends"))
        joined = blocks.join(above, ["tree", "block"]).select("tree", "block", "leaves", "height", "nodes", "kept", "lefts", "rights", "ends")
        schema = StructType.fromDDL("tree string, number long, lefts array<string>, rights array<string>").add(joined.schema["ends"]).add("kept", joined.schema["kept"].dataType.elementType)

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    tree, block, leaves, height, nodes = (batch.column(k)[row].as_py() for k in range(5))
                    upper = [batch.column(k)[row].as_py() for k in (6, 7)]
                    lefts, rights = ([own + more for own in side] for side, more in zip(block_paths(nodes, leaves, height), upper))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * leaves, pa.string()), pa.array(block * BLOCK + np.arange(leaves)), pa.array(lefts, pa.list_(pa.string())), pa.array(rights, pa.list_(pa.string())),
                         batch.column(8).take(pa.array([row] * leaves)), batch.column(5)[row].values], ["tree", "number", "lefts", "rights", "ends", "kept"])

        above = joined.mapInArrow(walk, schema)
    return above


def document_proofs(docs: DataFrame, path: str) -> DataFrame:
    """Write the manifest of docs under a new path and return the proof of every document.

    docs has lang, doc_id and leaf (a hex digest, see `leaf_digest`); select no others but those the result needs, as they are stored in the
    manifest.  The result has them with subroot (of the language), root, and lefts and rights: for each level up, the siblings before and
    after the node, joined.

    Within a language, documents are ordered by doc_id and then by leaf, nulls first; null is a language of its own.  Repeated
    rows are leaves of their own.  An empty table has no proofs.
    """
    kept = [name for name in docs.columns if name != "_"]
    # A sign before the language keeps null apart, and first.
    rows = docs.select(F.struct(*kept).alias("row")).select(F.coalesce(F.concat(F.lit("="), "row.lang"), F.lit("")).alias("tree"), F.col("row.doc_id").alias("key"), F.col("row.leaf").alias("digest"), "row")
    layers = _build(_numbered(rows, ["key", "digest"], f"{path}/documents"), ["row"], f"{path}/blocks")
    ends = functools.reduce(DataFrame.unionByName, [layer.where(F.col("total") <= BLOCK).select("tree", "root") for layer in layers])
    languages = ends.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("digest"))
    upper = _build(_numbered(languages, ["lang"], f"{path}/languages"), ["lang", "digest"], f"{path}/top")
    # Nothing lies above the last block, whose root is the root of all.
    last = upper[-1].select("tree", F.array().cast("array<string>").alias("lefts"), F.array().cast("array<string>").alias("rights"), F.struct("root").alias("ends"))
    tops = _descend(upper, last).select(F.col("kept.lang").alias("tree"), "lefts", "rights", F.struct(F.col("kept.digest").alias("subroot"), F.col("ends.root").alias("root")).alias("ends"))
    return _descend(layers, tops).select("kept.row.*", "ends.subroot", "ends.root", "lefts", "rights")


def folded_root(leaf: str) -> Column:
    """The root that a leaf digest gives with the siblings of a proof."""
    return F.aggregate(F.arrays_zip("lefts", "rights"), F.col(leaf), lambda node, level: F.sha2(F.concat(level["lefts"], node, level["rights"]).cast("binary"), 256))


def proof_digest() -> Column:
    """Digest of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip("lefts", "rights"), lambda level: F.concat(level["lefts"], level["rights"])), "").cast("binary"), 256)


def verify_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write the manifest of docs under a new path and check what is shown as each document against it.

    docs has lang, doc_id, leaf and shown, the digest of the row that is to be checked (null: the leaf itself).
    The result has doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.
    """
    proofs = document_proofs(docs.select("doc_id", "lang", "leaf", "shown"), path).withColumn("shown", F.coalesce("shown", "leaf"))
    folded = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded_root("shown").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
