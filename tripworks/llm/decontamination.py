"""Finding benchmark passages in training documents.

A document is compared with a benchmark item through windows of the item's length.
Only windows that share a shingle of five words with the item can be similar, so they
are the ones that get a 64-bit SimHash fingerprint, and they only meet that item.
Fingerprints meet through 21 blocks of 3 or 4 bits: any two that differ in 20 bits or
fewer agree in a block.  Each candidate is then verified by the exact similarity of
its counted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE_WORDS = 5
BLOCKS, BLOCK_BITS = 21, 3
RADIUS = BLOCKS - 1
#: A benchmark with more shingles than this isn't broadcast.
BROADCAST_SHINGLES = 2_000_000

_SPACES = " \t\n\x0b\x0c\r"


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace text by shingles, the hashes of every five words in a row; texts with fewer words have none.

    Explode them with an `_outer` function only: for the others, Spark adds a filter that computes them again
    from the text, with all words split anew for each.
    """
    plain = F.trim(F.translate(F.lower("text"), _SPACES, " " * len(_SPACES)))
    words = texts.withColumn("text", F.split(plain, " +"))
    inside = ", ".join(f"get(text, i + {k})" for k in range(SHINGLE_WORDS))
    return words.withColumn("shingles", F.expr(
        f"IF(size(text) < {SHINGLE_WORDS}, array(), transform(sequence(0, greatest(size(text), {SHINGLE_WORDS}) - {SHINGLE_WORDS}), i -> xxhash64({inside})))")).drop("text")


def _block(bits: str, k: str) -> str:
    """SQL of block k of a fingerprint; the last one also takes the bit that is left over."""
    return f"(shiftright({bits}, {BLOCK_BITS} * {k}) & IF({k} = {BLOCKS - 1}, {2 ** (64 - BLOCK_BITS * (BLOCKS - 1)) - 1}, {2**BLOCK_BITS - 1}))"


def _with_blocks(rows: DataFrame) -> DataFrame:
    """Add the SimHash of the column shingles, and one row for each of its blocks and each of the column items."""
    bits = F.expr("""aggregate(sequence(0, 63), CAST(0 AS BIGINT), (bits, b) -> bits |
        shiftleft(CAST(IF(aggregate(shingles, 0, (sum, h) -> sum + CAST(2 * (shiftright(h, b) & 1) - 1 AS INT)) > 0, 1, 0) AS BIGINT), b))""")
    return rows.withColumn("fingerprint", bits).withColumn("block", F.explode_outer(F.expr(
        f"flatten(transform(items, i -> transform(sequence(0, {BLOCKS - 1}), k -> struct(i AS item_id, k AS k, {_block('fingerprint', 'k')} AS bits))))"))).drop("items")


def _similarity(one: str, other: str) -> Column:
    """Sum of the smaller counts of each shingle over that of the larger ones, by one pass over both arrays in order."""
    return F.expr(f"""aggregate(
        sort_array(concat(transform({one}, h -> struct(h AS h, 1 AS n)), transform({other}, h -> struct(h AS h, -1 AS n)))),
        struct(CAST(0 AS BIGINT) AS h, 0 AS n, 0 AS apart),
        (s, x) -> struct(x.h AS h, IF(x.h = s.h, s.n, 0) + x.n AS n, s.apart + IF(x.h = s.h, 0, abs(s.n)) AS apart),
        s -> (size({one}) + size({other}) - s.apart - abs(s.n)) / (size({one}) + size({other}) + s.apart + abs(s.n)))""")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, word) for each benchmark item found in a document; word is where it begins.

    docs has doc_id and text, benchmark has item_id and text; other columns are ignored.  Similarity is the sum of
    the smaller counts of each shingle over that of the larger ones.  Of several places, the most similar counts.

    Null and empty texts match nothing, and neither do items of under five words, which any text may share by
    chance.  Rows that share a doc_id are one document; rows without a doc_id or item_id aren't reported.
    """
    items = _with_shingles(benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")).distinct()
    parts = items.select("item_id", F.size("shingles").alias("size"), F.posexplode_outer("shingles").alias("at", "shingle")).where("shingle IS NOT NULL")
    n_parts = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    # Where an item's shingle occurs, a window may begin as far before it as the shingle lies inside the item.
    known = F.broadcast(parts) if n_parts <= BROADCAST_SHINGLES else parts
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    places = (_with_shingles(texts).select("doc_id", F.posexplode_outer("shingles").alias("found", "shingle")).join(known, "shingle")
              .groupBy("doc_id", "size", F.greatest(F.lit(0), F.col("found") - F.col("at")).alias("word")).agg(F.collect_set("item_id").alias("items")))
    starts = places.groupBy("doc_id").agg(F.collect_list(F.struct("size", "word", "items")).alias("places"))
    windows = (_with_shingles(texts.join(starts, "doc_id")).select("doc_id", F.explode("places").alias("place"), "shingles")
               .select("doc_id", "place.word", "place.items", F.expr("slice(shingles, place.word + 1, place.size)").alias("shingles"), "place.size"))
    wanted = _with_blocks(items.select(F.array("item_id").alias("items"), F.size("shingles").alias("size"), "shingles"))
    near = (_with_blocks(windows).join(wanted.select("size", "block", F.col("fingerprint").alias("other"), F.col("shingles").alias("wanted")), ["size", "block"])
            # Without coalesce, Spark adds null checks that compute all fingerprints again from the texts, at many times the cost.
            .where(F.coalesce(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))), F.lit(8 * 8)) <= RADIUS)
            # Of the blocks that two fingerprints share, the first one reports them.
            .where(F.expr(f"forall(sequence(0, {BLOCKS - 1}), j -> j >= block.k OR {_block('(fingerprint ^ other)', 'j')} != 0)")))
    alike = near.select("doc_id", "block.item_id", "word", _similarity("shingles", "wanted").alias("similarity"))
    # The best place is taken first, so that Spark doesn't compute each similarity once more to filter by it.
    return (alike.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.min_by("word", F.struct(-F.col("similarity"), "word")).alias("word"))
            .where(F.col("similarity") >= similarity))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item is found; those without a doc_id stay."""
    return docs.join(benchmark_matches(docs, benchmark, similarity).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
