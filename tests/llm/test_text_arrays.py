"""What text functions take at a time, whatever the size of the batches that Spark sends."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tripworks.llm.text_arrays import ROWS, few_rows, shingle_sets
from tripworks.llm.text_columns import with_text_columns


def test_all_rows_come_a_few_at_a_time():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(first, end))}) for first, end in ((0, 0), (0, 2 * ROWS + 1), (2 * ROWS + 1, 2 * ROWS + 4))]
    parts = [part.column(0).to_pylist() for part in few_rows(batches)]
    assert [len(part) for part in parts] == [ROWS, ROWS, 1, 3]
    assert sum(parts, []) == list(range(2 * ROWS + 4))


def test_text_columns_are_made_from_a_few_rows(spark):
    def compute(texts):
        return [pa.array([len(texts)] * len(texts), pa.int64()), pa.array([text.as_py() for text in texts], pa.string())]

    docs = spark.range(0, 5 * ROWS, 1, 1).selectExpr("id", "IF(id % 7 = 0, NULL, concat('text ', id)) AS text")
    found = with_text_columns(docs, compute, "together long, seen string").collect()
    assert sorted((row.id, row.seen) for row in found) == [(n, f"text {n}" if n % 7 else None) for n in range(5 * ROWS)]
    assert {row.together for row in found} == {ROWS}


def test_shingles_of_many_texts_take_little_memory():
    # Made-up texts of 2 MB in all.
    texts = pa.array([" ".join(f"w{row}x{k}" for k in range(250)) for row in range(1000)])
    for _ in shingle_sets(texts.slice(0, 1), 5):
        pass
    tracemalloc.start()
    try:
        found = sum(len(shingles) for shingles in shingle_sets(texts, 5))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 1000 * 246
    assert most < 16 << 20
