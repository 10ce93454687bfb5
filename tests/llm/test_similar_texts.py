"""Groups of similar texts against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import similar_texts


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def plainly(rows, n, percent):
    sets, up = [shingles(text, n) for _, text in rows], list(range(len(rows)))

    def root(k):
        while up[k] != k:
            k = up[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                up[root(a)] = root(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[root(k)] = min(least.get(root(k), doc_id), doc_id)
    return sorted((doc_id, len(sets[k]), least[root(k)]) for k, (doc_id, _) in enumerate(rows))


def found(df, n, percent, **more):
    return sorted(map(tuple, similar_texts.similar_documents(df, n, percent, **more).collect()))


def corpus(seed):
    """Made-up texts in families of edited copies, with a passage that most of them hold."""
    r = random.Random(seed)
    word = lambda: r.choice("Ab c dé e f g h i j k l m n o p".split()) + str(r.randrange(40))
    common, texts = [word() for _ in range(40)], []
    for _ in range(25):
        base = [word() for _ in range(r.choice([1, 2, 4, 5, 12, 60, 200]))] + common * r.randrange(2)
        for _ in range(r.randint(1, 8)):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = word()
            texts.append(r.choice([" ", "\n", " \t"]).join(copy))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, n, percent, block_sets", [(1, 3, 90, 500), (2, 5, 80, 500), (3, 5, 80, 3)])
def test_equals_all_pairs(spark, seed, n, percent, block_sets):
    rows = corpus(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(df, n, percent, block_sets=block_sets) == plainly(rows, n, percent)


def test_ngrams_are_ordered_by_exact_counts(spark):
    rows = corpus(4)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = Counter(g for _, text in rows for g in next(similar_texts.ngram_sets([text], 2)).tolist())
    ranked = similar_texts.ranked_sets(df, 2, 50, len(counts)).collect()
    for row in ranked:
        grams = np.frombuffer(row.grams, np.uint64).tolist()
        assert grams == sorted(grams, key=lambda g: (counts[g], g))
    assert len(ranked) > 20


def test_tasks_stay_small_where_texts_share_ngrams_but_are_not_alike(spark, monkeypatch):
    """Made-up texts of random words, connected through words that few of them share; 40 have a near copy."""
    r = random.Random(5)
    rows = [(k, " ".join(f"w{x}" for x in r.sample(range(300), 10))) for k in range(300)]
    rows += [(300 + k, text + " x") for k, (_, text) in enumerate(rows[:40])]
    sizes, join = [], similar_texts._join_blocks

    def watched(members, percent):
        sizes.extend(r["count"] for r in members.groupBy("cluster", "block").count().collect())
        return join(members, percent)

    monkeypatch.setattr(similar_texts, "_join_blocks", watched)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(df, 1, 80, block_sets=20) == plainly(rows, 1, 80)
    assert 20 < max(sizes) <= 80


def test_odd_rows(spark):
    rows = [(9, None), (8, ""), (7, " \t"), (6, "one"), (5, "ONE"), (4, "One two"), (3, "x" * 5000 + " y z"), (2, "X" * 5000 + " y z"), (1, "é ü ö"), (1, "é ü ö"),
            (0, "a b " * 20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"set_id": F.lit("x"), "key": F.lit(None).cast("int")})
    assert found(df, 3, 90) == plainly(rows, 3, 90)
    assert found(df.limit(0), 3, 90) == []
    kept = similar_texts.keep_one(df)
    assert kept.columns == df.columns and {5, 2, 0} <= {r.doc_id for r in kept.collect()}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(1, a), (2, a + " x"), (2, b), (3, c), (3, c + " x"), (3, c), (None, "n " + a), (None, "d e f g h i"), (None, "d e f g h i"), (4, None), (4, "")]
    kept = similar_texts.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(((r.doc_id or 0, (r.text or "")[:2]) for r in kept)) == [(0, "d "), (1, "a0"), (2, "b0"), (3, "c0"), (4, ""), (4, "")]
