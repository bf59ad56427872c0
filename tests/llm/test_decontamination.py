"""Benchmark passages in documents against a search of every window.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from tripworks.llm.decontamination import benchmark_matches

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"  # with clashing extra columns


def _shingles(text):
    words = text.lower().split()
    return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]


def _similarities(docs, items):
    """The best similarity of each item and document over all windows of the item's length."""
    best, parts = {}, {doc_id: _shingles(text) for doc_id, text in docs}
    for item_id, wanted in ((i, _shingles(text)) for i, text in items):
        goal = Counter(wanted)
        for doc_id, found in parts.items():
            for k in range(len(found) if goal.keys() & found else 0):
                mine = Counter(found[k:k + len(wanted)])
                value = (mine & goal).total() / (mine | goal).total()
                if value >= best.get((doc_id, item_id), 0.8):
                    best[doc_id, item_id] = value
    return best


def test_changed_passages_are_found_like_by_a_full_search(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(49, 75)))) for k in range(150)]
    docs = []
    for k, text in items:
        passage = text.split()
        passage[rng.randrange(len(passage))] = "changed"  # similarities of 0.8 to 0.99
        docs.append((k, " ".join(rng.choices(words, k=rng.randint(0, 60)) + passage + rng.choices(words, k=20))))
    # A repeated line inside an item, and an opening that all of these items and documents share.
    opening = "which of the following statements about it is right "
    items += [(1000 + k, opening + " ".join(rng.choices(words, k=50)) + " again and again and again and again and again") for k in range(20)]
    docs += [(1000 + k, (items[150 + k][1] if k % 2 else opening + "none of them") + " end") for k in range(20)]
    found = benchmark_matches(spark.createDataFrame([(*row, "x") for row in docs], DOCS), spark.createDataFrame([(*row, "x") for row in items], ITEMS)).collect()
    expected = _similarities(docs, items)
    assert len(expected) > 150
    got = {(row.doc_id, row.item_id): row.similarity for row in found}
    assert len(got) == len(found) and got.keys() <= expected.keys()
    assert all(abs(expected[pair] - value) < 1e-9 for pair, value in got.items())
    assert len(got) >= 0.99 * len(expected)


def test_rows_without_a_passage(spark):
    text = "one two three four five six seven eight"
    docs = [(1, None, "x"), (2, "", "x"), (None, text, "x"), (3, text, "x"), (3, text, "x"), (4, "one two three four", None)]
    items = [(7, text.upper(), "x"), (7, text.upper(), "x"), (None, text, "x"), (8, None, "x"), (9, "", "x"), (10, "one two three four", "x")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert [tuple(row) for row in benchmark_matches(docs, items).collect()] == [(3, 7, 1.0, 0)]
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0
