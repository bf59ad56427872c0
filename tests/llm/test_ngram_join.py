"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tripworks.llm import ngram_join
from tripworks.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_groups(rows, width, threshold):
    """{doc_id: (set size, smallest linked doc_id)} by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if common * threshold.denominator >= threshold.numerator * (len(sets[i]) + len(sets[j]) - common):
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
    return {k: (len(sets[k]), find(k)) for k in ids}


def made_up_documents(seed):
    """Random texts (made up for the test) with copies that differ in a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["the", "of", "É"]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 9, 10, 11, 12, 30, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy[rng.randint(0, 1):]).upper())
    return list(enumerate([None, "", " \n", *texts]))


@pytest.mark.parametrize("width,threshold", [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
@pytest.mark.parametrize("tile,paired", [(1_000_000, 256), (300, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, threshold, tile, paired):
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", tile)  # small tiles cut clusters into chunks
    monkeypatch.setattr(ngram_join, "PAIRED", paired)  # with few pairs, shingles of four texts count as widespread
    rows = made_up_documents(width)
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, threshold).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, width, threshold)


def test_empty_table_repeated_and_null_ids(spark):
    schema = "doc_id long, text string, node string, shingle int"
    assert ngram_join.similar_groups(spark.createDataFrame([], schema)).count() == 0
    text = "one two three four five six seven eight"
    rows = [(7, text, "x", 1), (7, text, "x", 1), (3, text, None, 2), (None, text, "y", 3), (9, None, "z", 4)]
    docs = spark.createDataFrame(rows, schema)
    found = sorted(((r.doc_id, r.component_id) for r in ngram_join.similar_groups(docs).collect()), key=str)
    assert found == [(3, 3), (7, 3), (7, 3), (9, 9), (None, None)]
    left = ngram_join.without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [3, 9, None]


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(100, 101), (5, 5), (None, 4)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(60)}, 100: 100, 101: 100}


def test_linked_pairs_cross_sides_only():
    same = np.arange(50, dtype=np.uint64)
    assert ngram_join.linked_pairs([same, same.copy()], np.array([0, 0]), Fraction(9, 10)) == []
    assert len(ngram_join.linked_pairs([same, same.copy()], np.array([0, 1]), Fraction(9, 10))) == 1


def first_join(df):
    """The last join of a query, which comes first in its plan."""
    return re.search(r"\w+Join", df._jdf.queryExecution().executedPlan().toString())[0]


def test_texts_are_not_shuffled_to_meet_few_tiles(spark, monkeypatch):
    joins = []
    compared = ngram_join._tile_links

    def noted(tiled, *settings):
        joins.append(first_join(tiled))
        return compared(tiled, *settings)

    monkeypatch.setattr(ngram_join, "_tile_links", noted)
    ngram_join.similar_groups(spark.createDataFrame(made_up_documents(5), "doc_id long, text string"))
    assert joins == ["BroadcastHashJoin"]


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_one_document_of_each_group_stays_whatever_the_join(spark, monkeypatch, limit):
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", limit)
    rows = made_up_documents(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = brute_groups(rows, 5, Fraction(4, 5))
    assert sorted(r.doc_id for r in ngram_join.without_near_copies(docs).collect()) == sorted(k for k, (_, first) in groups.items() if k == first)


def test_texts_are_not_shuffled_to_drop_few(spark):
    docs = spark.createDataFrame(made_up_documents(5), "doc_id long, text string")
    assert first_join(ngram_join.without_near_copies(docs)) == "BroadcastHashJoin"
