"""The manifest against hashes of plain nested lists.  All rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripworks.llm import merkle_manifest as manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings of all levels joined."""
    places, paths, level = list(range(len(leaves))), [""] * len(leaves), leaves
    while len(level) > 1:
        for leaf, at in enumerate(places):
            run = at // 8 * 8
            paths[leaf] += "".join(x for k, x in enumerate(level[run:run + 8], run) if k != at)
        level, places = [H(*level[k:k + 8]) for k in range(0, len(level), 8)], [at // 8 for at in places]
    return level[0], paths


@pytest.mark.parametrize("levels", range(1, 6))
def test_addresses_use_every_place_once(levels):
    places = manifest.addresses(levels)
    assert [len(x) for x in places] == [8**k for k in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(sum(map(len, places))))


@pytest.mark.parametrize("height", [1, 4])
def test_proofs_equal_plain_trees(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 8**height)  # small blocks make several layers
    rows = [(k * 7919 % 1000, lang, f"text {k}", "x") for lang, n in (("en", 577), ("de", 9), (None, 8), ("fr", 1), ("a", 65), ("é", 2)) for k in range(n)]
    rows += [(None, "de", None, None), (3, "fr", "same", "x"), (3, "fr", "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(3)
    shown = docs.select("doc_id", "lang", manifest.leaf_digest(["doc_id", "lang", "text"]).alias("leaf"))
    proofs = manifest.document_proofs(shown, f"{tmp_path}/m")
    other = F.when(F.col("doc_id") % 3 == 0, F.lit("0" * 64)).otherwise(F.col("leaf"))
    found = proofs.withColumn("other", other).select("*", manifest.proof_digest().alias("proof"), manifest.folded_root("leaf").alias("folded"), manifest.folded_root("other").alias("changed")).collect()

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = {}
    for doc_id, lang, text, _ in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, H(field(doc_id), field(lang), field(text))))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [plain_tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in langs]
    root, above = plain_tree([subroot for subroot, _ in built])
    wanted = sorted((str(lang), leaf, subroot, root, H(path + more)) for lang, (subroot, paths), more in zip(langs, built, above) for (*_, leaf), path in zip(sorted(trees[lang]), paths))
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, r.proof) for r in found) == wanted
    assert all(r.folded == root and (r.changed == root) == (r.other == r.leaf) for r in found)


def test_no_documents_have_no_proofs(spark, tmp_path):
    assert manifest.document_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string"), f"{tmp_path}/m").count() == 0
