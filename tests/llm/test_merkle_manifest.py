"""The manifest against a tree built in one place, for every row."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.llm import merkle_manifest as merkle


def plain(rows, received):
    """``(id, leaf, subroot, root, proof, folded root)`` per row, from whole trees."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: merkle.digest(*map(field, row))

    def climb(nodes):
        """The root, and each node's way there as (siblings before, siblings after)."""
        ways, places = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for k, place in enumerate(places):
                run = nodes[place // 2 * 2:place // 2 * 2 + 2]
                ways[k].append((run[:place % 2], run[place % 2 + 1:]))
                places[k] = place // 2
            nodes = [merkle.digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        return nodes[0], ways

    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((k for k, r in enumerate(rows) if r[2] == lang), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf(rows[k])))
        trees.append((own, *climb([leaf(rows[k]) for k in own])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, ways), above in zip(trees, upper):
        for k, way in zip(own, ways):
            folded = leaf(received[k])
            for before, after in way + above:
                folded = merkle.digest(*before, folded, *after)
            siblings = [s for before, after in way + above for s in before + after]
            found.append((rows[k][0], leaf(rows[k]), subroot, root, merkle.digest(*siblings), folded))
    return found


@pytest.mark.parametrize("height, n", [(2, 90), (3, 41), (12, 60)])
def test_manifest_equals_whole_trees(spark, height, n):
    rnd = random.Random(n)
    rows = [(k // 2 * 3, rnd.choice(["a", None]), rnd.choice(["en", "en", "en", "de", "ñ", "", None]), rnd.choice([5, None]), rnd.choice(["é 🙂", "", None, "x" * 99])) for k in range(n)]
    rows += [(None, None, "one", None, None), (7, "a", "en", 1, "same"), (7, "a", "en", 1, "same")]
    received = [(*r[:3], r[3] + 1 if r[3] and (r[0] or 0) % 2 else r[3], r[4]) for r in rows]
    docs = spark.createDataFrame([(*r, g[3], "x") for r, g in zip(rows, received)], "doc_id long, source string, lang string, n_chars long, text string, got long, leaf string")
    found = merkle.manifest(docs, {"n_chars": "got"}, with_steps=True, height=height).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted(plain(rows, received), key=repr)
    assert all(r.verified == (r.folded_root == r.root) and merkle.fold(r.leaf, r.steps) == r.root for r in found)
    assert 0 < sum(not r.verified for r in found) < len(rows)


def test_single_rows_and_empty_tables(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), *(F.lit(None).cast("string").alias(c) for c in merkle.FIELDS[1:]))
    row = merkle.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == merkle.digest("1:0----") and row.proof_sha256 == merkle.digest()
    assert merkle.manifest(docs.limit(0)).count() == 0
