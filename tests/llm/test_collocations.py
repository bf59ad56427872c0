"""Collocations against a plain count of all phrases.  The texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tripworks.llm.collocations import _partial_counts, _Tally, mine_collocations


def plain_collocations(rows, threshold, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i:i + k]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("cells", [1 << 18, 64])
def test_equals_plain_counts(spark, cells):
    rng = random.Random(4)
    words = ["new", "york", "city", "of", "the", "Über", "étude", "x|y", "taxi", "driver"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60)))
             + rng.choice(["", "New York City taxi driver"])) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("de", " .\n"), ("en", "la la la la la la"), ("en", "a b c d e f g" * 12)]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(5)
    found = mine_collocations(docs, threshold=12, top=60, shards=3, cells=cells).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 12, 5, 60)


def test_tally_sums_up_repeated_phrases():
    rng, tally, wanted = random.Random(2), _Tally(), Counter()
    for _ in range(30):
        part = Counter(rng.choices(range(200), k=rng.randint(0, 90)))
        wanted += part
        keys = np.array(sorted(part), np.uint64)
        new = keys[tally.add(keys, np.array([part[int(k)] for k in keys], np.int64))]
        tally.names.append(pa.RecordBatch.from_arrays([pa.array(["x"] * len(new), pa.string()), pa.array([str(k) for k in new], pa.string())], ["lang", "phrase"]))
    rows = [row for batch in tally.batches() for row in batch.to_pylist()]
    assert len(rows) == len(wanted) and {int(r["phrase"]): r["n"] for r in rows} == wanted


def test_more_parts_hand_on_no_more_phrases(spark):
    docs = spark.range(400).selectExpr("'en' AS lang", "'new york city taxi' AS text").repartition(100)
    reached = spark.sparkContext.broadcast(np.zeros(64, np.uint8))
    found = _partial_counts(docs, reached, 5, 64).groupBy("phrase").agg({"n": "sum", "*": "count"}).collect()
    assert len(found) == 11 and {row["sum(n)"] for row in found} == {400, 1600}
    assert max(row["count(1)"] for row in found) <= spark.sparkContext.defaultParallelism


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string"), cells=64).count() == 0
