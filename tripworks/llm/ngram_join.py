"""Exact similarity join of documents on word n-grams, reported as groups of linked documents.

Documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  The join never lists all pairs of a group:

1. Documents with equal sets become one node, named by a 64-bit fingerprint of the set.
2. Two sets that are similar enough must share one of their few rarest shingles
   (rarest in any fixed order of shingles; the order here comes from counts over
   the whole corpus).  Nodes with such a shingle in common form clusters; no link
   leaves a cluster.
3. Clusters are dealt into tiles of bounded size, by bands of set size.  Inside a
   tile, bit counts of hashed bitmaps bound the overlap of each pair from above;
   pairs that pass and aren't yet connected get an exact sorted-array
   intersection.  A tile returns a spanning forest of its links.
4. Connected components of all forests are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripworks.llm.components import connected_components
from tripworks.llm.text_arrays import few_rows, mix, shingle_sets
from tripworks.operators.enrich import broadcast_if_small
from tripworks.session import checkpoint_root

#: Counters of shingle frequencies, shared by all shingles with the same low bits.
COUNTERS = 1 << 17
#: A shingle of so many sets or fewer pairs them all; the sets of a more common one are tied in a row.
PAIRED = 256
#: Groups into which the sets of a passage that stands out in the whole corpus are dealt.
PARTS = 64
#: Shingles that one side of a tile holds at most, but for a single larger document.
TILE_SHINGLES = 1_000_000
#: Tables of ids with so many rows or fewer go to the texts, which then needn't be shuffled to meet them.
BROADCAST_ROWS = 1_000_000


def _fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle at each counter; the driver gets COUNTERS sums at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(totals, shingles & np.uint64(COUNTERS - 1), 1)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(totals[slots])], ["slot", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    for slot, n in docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    return counts


def _shared(n: int, threshold: Fraction) -> int:
    """How many of its rarest shingles a set of n must share with each similar one: about a twentieth of all."""
    return max(1, min(n // 20, math.ceil(threshold * n)))


def _set_rows(docs: DataFrame, width: int, threshold: Fraction, counts: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, node and the rarest shingles, `_shared` of which any similar set has among its own.

    The first `n_rare` of them aren't widespread, the others may each be in a large part of all sets.
    """
    # Shingles of passages that many documents share stand out from the counters' usual values and come last.
    usual = np.median(counts)
    common = np.where(counts > usual + 6 * math.sqrt(usual) + 3, counts, 0)
    widespread = usual + 6 * math.sqrt(usual) + PAIRED

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes, nodes, rarest, rare = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                n = len(shingles)
                sizes.append(n)
                nodes.append(_fingerprint(shingles) if n else None)
                kept = n - math.ceil(threshold * n) + 1
                if kept < 2 and n < threshold * (n + 1):  # only an equal set is similar
                    rarest.append(np.zeros(0, np.int64))
                    rare.append(0)
                    continue
                kept = min(n, kept - 1 + _shared(n, threshold))
                found = common[shingles & np.uint64(COUNTERS - 1)]
                order = np.lexsort((shingles, found))[:kept]
                rarest.append(shingles[order].view(np.int64))
                rare.append(int((found[order] <= widespread).sum()))
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in rarest]))).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rarest])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), keys, pa.array(rare, pa.int32())],
                ["doc_id", "n_shingles", "node", "rarest", "n_rare"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, node long, rarest array<long>, n_rare int")


def _candidates(keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Edges (a, b) that connect all similar nodes, from rows node, n (size of its set), shingle, widespread.

    Nodes that share a shingle of few sets are paired, and pairs with enough such shingles stay.  A more common
    shingle ties each node to the one before it in order of size: every similar pair with that shingle is then
    connected through the nodes between, whose sizes are similar too.
    """
    ordered = Window.partitionBy("shingle").orderBy("n", "node")
    similar_size = F.col("other.n") * threshold.denominator >= F.col("n") * threshold.numerator
    found = keys.where("NOT widespread").select("node", "n", F.count("*").over(Window.partitionBy("shingle")).alias("sets"),
                                                F.collect_list(F.struct("node", "n")).over(ordered.rowsBetween(1 - PAIRED, -1)).alias("before"))
    before = F.when(F.col("sets") > PAIRED, F.slice("before", -1, 1)).otherwise(F.col("before"))
    pairs = found.where("sets > 1 AND size(before) > 0").select("node", "n", "sets", F.explode(before).alias("other")).where(similar_size)
    # As in _shared, for the smaller of the two sets.
    least = F.greatest(F.lit(1), F.floor(F.col("smaller") / 20))
    paired = (pairs.groupBy(F.col("other.node").alias("a"), F.col("node").alias("b"), F.col("other.n").alias("smaller"))
              .agg(F.count("*").alias("shared"), F.max("sets").alias("sets")).where((F.col("sets") > PAIRED) | (F.col("shared") >= least)).select("a", "b"))
    # The sets of a widespread shingle are tied within parts, and the first node of each size and part across them.
    parts = keys.where("widespread").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)))
    firsts = parts.groupBy("shingle", "n", "part").agg(F.min("node").alias("node"))
    last = F.lag(F.struct("node", "n"))
    tied = (parts.select("node", "n", last.over(Window.partitionBy("shingle", "part").orderBy("n", "node")).alias("other"))
            .union(firsts.select("node", "n", last.over(Window.partitionBy("shingle").orderBy("n", "part")).alias("other"))))
    return paired.union(tied.where(similar_size).select("other.node", "node").distinct())


def _tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Deal the nodes (node, doc_id, n_shingles, cluster) into tiles: tile, side, node, doc_id, cluster.

    Clusters that fit share tiles, within which each is compared by itself (side 2).  Of a larger one, each
    size band is cut into chunks; every two chunks whose sizes can be similar meet in one tile, as sides 0
    and 1, and each chunk meets itself as side 2.
    """
    # A band is as wide as the sizes of similar sets can differ, so they lie in one band or two next to each other.
    width = -math.log(threshold) * 1.000001
    banded = members.withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / width).cast("int"))
    bands = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("n"), F.sum("n_shingles").alias("total"))
    clusters = bands.groupBy("cluster").agg(F.sum("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("chunks"))
    packs = math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / TILE_SHINGLES) + 1
    placed = banded.join(clusters, "cluster")
    small = placed.where(F.col("total") <= TILE_SHINGLES).select(
        F.pmod(F.xxhash64("cluster"), F.lit(packs)).alias("tile"), F.lit(2).alias("side"), "node", "doc_id", "cluster")
    meetings = F.expr("""flatten(array(
        transform(sequence(0, chunks[band] - 1), j -> struct(band AS band, least(j, chunk) AS low, 0 AS step, greatest(j, chunk) AS high, CASE WHEN j = chunk THEN 2 WHEN j > chunk THEN 0 ELSE 1 END AS side)),
        transform(filter(sequence(0, coalesce(chunks[band + 1], 0)), j -> j < coalesce(chunks[band + 1], 0)), j -> struct(band AS band, chunk AS low, 1 AS step, j AS high, 0 AS side)),
        transform(filter(sequence(0, coalesce(chunks[band - 1], 0)), j -> j < coalesce(chunks[band - 1], 0)), j -> struct(band - 1 AS band, j AS low, 1 AS step, chunk AS high, 1 AS side))))""")
    large = (placed.where(F.col("total") > TILE_SHINGLES).withColumn("chunk", F.expr("CAST(pmod(xxhash64(node), chunks[band]) AS int)"))
             .select(F.explode(meetings).alias("met"), "node", "doc_id", "cluster")
             .select(F.xxhash64("cluster", "met.band", "met.low", "met.step", "met.high").alias("tile"), F.col("met.side").alias("side"), "node", "doc_id", "cluster"))
    return small.union(large)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, with 16 bits or more for each element of the largest."""
    bits = 1 << max(8, (16 * max(map(len, sets)) - 1).bit_length())
    rows = np.zeros((len(sets), bits // 64), np.uint64)
    for row, shingles in zip(rows, sets):
        place = (shingles >> np.uint64(20)) & np.uint64(bits - 1)
        np.bitwise_or.at(row, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
    return rows


def linked_pairs(sets: list[np.ndarray], sides: np.ndarray, threshold: Fraction) -> list[tuple[int, int]]:
    """A spanning forest of the links between the sorted arrays; of sides 0 and 1, only pairs across count."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    sides = np.asarray(sides)[order]
    group = np.arange(len(sets))
    found = []
    # Bitmaps of neighbours in size have the same width: they're made for a run of sizes at a time.
    first, made, bitmaps = 0, 0, None
    for at, i in enumerate(order):
        most = int(np.searchsorted(sizes, math.floor(int(sizes[at]) / threshold), "right"))
        if most <= at + 1:
            continue
        if most > made:
            first, made = at, max(most, min(2 * most - at + 64, int(np.searchsorted(sizes, 2 * sizes[at], "right"))))
            bitmaps = _bitmaps([sets[j] for j in order[first:made]])
        others = np.arange(at + 1, most)
        others = others[(group[others] != group[at]) & ((sides[others] != sides[at]) | (sides[at] == 2))]
        if not len(others):
            continue
        # Each bit of one set that the other lacks stands for an element that the other lacks.
        only = np.bitwise_count(bitmaps[at - first] & ~bitmaps[others - first]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(~bitmaps[at - first] & bitmaps[others - first]).sum(axis=1, dtype=np.int64)
        bound = np.minimum(sizes[at] - only, sizes[others] - extra)
        passed = others[threshold.denominator * bound >= threshold.numerator * (sizes[at] + sizes[others] - bound)]
        mine = sets[i]
        for other in passed:
            if group[other] == group[at]:
                continue
            theirs = sets[order[other]]
            place = np.searchsorted(theirs, mine)
            place[place == len(theirs)] = 0
            common = int((theirs[place] == mine).sum())
            if threshold.denominator * common >= threshold.numerator * (len(mine) + len(theirs) - common):
                found.append((i, order[other]))
                group[group == group[other]] = group[at]
    return found


def _tile_links(tiled: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) between nodes, from rows tile, side, node, text."""
    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [x for chunk in table.column("text").chunks for x in shingle_sets(chunk, width)]
        clusters = table.column("cluster").to_numpy()
        # Rows that share a doc_id bring each other's texts: only the node's own set counts.
        own = np.array([_fingerprint(x) for x in sets]) == nodes
        order = np.flatnonzero(own)[np.argsort(clusters[own], kind="stable")]
        sides = table.column("side").to_numpy()
        pairs = []
        for rows in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            pairs += [(nodes[rows[i]], nodes[rows[j]]) for i, j in linked_pairs([sets[r] for r in rows], sides[rows], threshold)]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return tiled.groupBy("tile").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents linked by similar word shingles.

    docs has doc_id and text; other columns are ignored.  Returns one row for each row of docs: doc_id,
    n_shingles (size of its set) and component_id, the smallest doc_id reachable over links, itself included.

    Documents without words (null or empty text) are linked with nothing.  Rows that share a doc_id stay
    apart unless their texts link.  Rows without a doc_id get a null component_id and link nothing.
    """
    checkpoint_root(docs.sparkSession)
    counts = _shingle_counts(docs, width)
    sets = _set_rows(docs, width, threshold, counts).checkpoint()
    rows = sets.where("doc_id IS NOT NULL AND size(rarest) > 0")
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("rows")).checkpoint()
    # Only sets that several documents have are brought together; the others, mostly nearly all, stay where they are.
    repeated = broadcast_if_small(nodes.where("rows > 1").select("node"), BROADCAST_ROWS)
    described = rows.select("node", "rarest", "n_rare", F.col("n_shingles").alias("n"))
    keys = (described.join(repeated, "node", "left_anti")
            .union(described.join(repeated, "node", "left_semi").groupBy("node").agg(*[F.first(c).alias(c) for c in ("rarest", "n_rare", "n")]))
            .select("node", "n", "n_rare", F.posexplode("rarest").alias("at", "shingle")).select("node", "n", "shingle", (F.col("at") >= F.col("n_rare")).alias("widespread")))
    clusters = connected_components(_candidates(keys, threshold))
    members = nodes.drop("rows").join(clusters.withColumnRenamed("component", "cluster"), "node").checkpoint()
    tiles = broadcast_if_small(_tiles(members, threshold), BROADCAST_ROWS)
    links = _tile_links(docs.select("doc_id", "text").join(tiles, "doc_id").select("tile", "side", "node", "cluster", "text"), width, threshold)
    groups = connected_components(links)
    labelled = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.where("doc_id IS NOT NULL AND node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """The documents left when one of each group of similar ones stays, the one with the smallest doc_id.

    Documents without words and rows without a doc_id all stay.  Of repeated rows with equal doc_id and text one
    stays; different texts under one doc_id count as one document.
    """
    groups = similar_groups(docs, width, threshold).where("doc_id IS NOT NULL")
    # Most documents stay as they are: only the ids of the others have to meet the texts.
    marked = groups.groupBy("doc_id").agg(F.count(F.when(F.col("doc_id") == F.col("component_id"), 1)).alias("rows")).where("rows != 1").checkpoint()
    # The documents travel as one struct, so that no name can clash.
    found = docs.where("doc_id IS NOT NULL").select(F.struct("*").alias("row"), "doc_id").join(broadcast_if_small(marked, BROADCAST_ROWS), "doc_id", "left")
    return (found.where("rows IS NULL").select("row.*")
            .union(found.where("rows > 1").withColumn("text", F.col("row.text")).dropDuplicates(["doc_id", "text"]).select("row.*"))
            .union(docs.where("doc_id IS NULL")))
