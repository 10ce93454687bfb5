"""Items that go together and recommendations, against brute force and on the last day's views."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from conftest import data_root
from oracle import duck

from eventlens.operators import coviews
from eventlens.plans import recommend


def test_shared_viewers_of_busy_users_and_popular_items_equal_brute_force(spark):
    rnd = random.Random(1)
    pairs = {("busy", str(i)) for i in range(60)} | {(f"u{u}", "popular") for u in range(40)}
    pairs |= {(f"u{rnd.randrange(40)}", str(rnd.randrange(60))) for _ in range(200)}
    expected = Counter()
    for user in {u for u, _ in pairs}:
        expected.update(combinations(sorted(i for u, i in pairs if u == user), 2))
    rows = spark.createDataFrame(sorted(pairs), "user_id string, item_id string")
    for set_size in (7, 256):
        assert {(r.a, r.b): r.shared for r in coviews.shared_viewers(rows, set_size).collect()} == expected


def test_closest_items_are_found_without_shuffling_pairs_of_items(spark):
    rnd = random.Random(3)
    views = {("busy", str(i)) for i in range(60)} | {(f"u{u}", "popular") for u in range(40)}
    views |= {(f"u{rnd.randrange(40)}", str(int(rnd.paretovariate(0.6)) % 70)) for _ in range(400)}
    shared = Counter()
    for user in {u for u, _ in views}:
        own = [i for u, i in views if u == user]
        shared.update((a, b) for a in own for b in own if a != b)
    expected = {(a, rank, b, shared[a, b]) for a in {i for _, i in views}
                for rank, b in enumerate(sorted((b for x, b in shared if x == a), key=lambda b: (-shared[a, b], b))[:3], 1)}
    pairs = spark.createDataFrame(sorted(views), "user_id string, item_id string")
    for popular, block_pairs, chunk in ((1000, 10 ** 6, 10 ** 6), (8, 50, 30), (0, 50, 30)):
        items = coviews.numbered(pairs, popular)
        names = {r.item: r.item_id for r in items.collect()}
        assert [names[i] for i in sorted(names)] == sorted(names.values())
        close = coviews.closest(pairs.join(items, "item_id").select("user_id", "item"), 3, block_pairs, chunk)
        assert {(names[r.item], r.rank, names[r.other], r.shared) for r in close.collect()} == expected


def test_closest_items_are_joined_by_item_without_another_shuffle(spark):
    pairs = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "b"), (None, "a")], "user_id string, item_id string")
    items = coviews.numbered(pairs)
    named = coviews.closest(pairs.join(items, "item_id").select("user_id", "item"), 3).join(items.hint("merge"), "item")
    # One for the window over each item's others and one for the items' names.
    assert named._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(item#") == 2
    assert {(r.item_id, r.rank, r.shared) for r in named.collect()} == {("a", 1, 1), ("b", 1, 1)}


def test_popular_unseen_items_fill_each_users_gaps(spark):
    rnd = random.Random(2)
    pairs = sorted({(rnd.randrange(30), str(int(rnd.paretovariate(0.5)) % 40)) for _ in range(400)})
    rows = spark.createDataFrame(pairs, "user_id long, item_id string")
    items = coviews.popularity(rows)
    places = {r.item_id: r.place for r in items.collect()}
    viewers = Counter(i for _, i in pairs)
    order = sorted(places, key=places.get)
    assert sorted(places.values()) == list(range(1, len(viewers) + 1)) and [viewers[i] for i in order] == sorted(viewers.values(), reverse=True)
    found = {(r.user_id, r.item_id) for r in coviews.popular_unseen(rows, items, 5).collect()}
    assert found == {(u, i) for u in {u for u, _ in pairs} for i in [i for i in order if (u, i) not in set(pairs)][:5]}


def test_recommendations_follow_the_users_own_views(spark):
    # Two made-up groups of users, each with its own items; every user has missed one of them.
    pairs = [(f"{g}{u}", f"{g}-item{i}") for g in "ab" for u in range(8) for i in range(8) if i != u]
    found = coviews.recommend(spark.createDataFrame(pairs, "user_id string, item_id string"), n=3).collect()
    assert {(r.user_id, r.item_id) for r in found if r.rank == 1} == {(f"{g}{u}", f"{g}-item{u}") for g in "ab" for u in range(8)}
    assert coviews.recommend(spark.createDataFrame([], "user_id string, item_id string")).count() == 0
    everything = spark.createDataFrame([("u", "x"), ("u", "y"), ("v", "x")], "user_id string, item_id string")
    assert [tuple(r)[:3] for r in coviews.recommend(everything).collect()] == [("v", 1, "y")]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recommendations_are_new_and_hit_the_last_days_views(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = recommend.item_recommendations(spark, data_dir).toPandas()
    con = duck(data_dir)
    con.register("found", found)
    con.execute("""CREATE TEMP TABLE views AS SELECT user_id, item_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day
                   FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL;
                   CREATE TEMP TABLE early AS SELECT DISTINCT user_id, item_id FROM views WHERE day < (SELECT max(day) FROM views);
                   CREATE TEMP TABLE late AS SELECT DISTINCT user_id, item_id FROM views WHERE day = (SELECT max(day) FROM views)""")
    value = lambda sql: con.execute(sql).fetchone()[0]
    assert value("SELECT count(*) FROM found SEMI JOIN early USING (user_id, item_id)") == 0
    assert value("SELECT count(*) FROM found ANTI JOIN (SELECT DISTINCT item_id FROM early) USING (item_id)") == 0
    n_items = value("SELECT count(DISTINCT item_id) FROM early")
    wrong = f"""SELECT count(*) FROM (SELECT user_id, count(*) AS k FROM early GROUP BY 1) u LEFT JOIN
                (SELECT user_id, count(DISTINCT item_id) AS n, max(rank) AS last FROM found GROUP BY 1) f USING (user_id)
                WHERE coalesce(n, 0) <> least(10, {n_items} - k) OR coalesce(last, 0) <> least(10, {n_items} - k)"""
    assert value(wrong) == 0
    hits = value("SELECT count(*) FROM found SEMI JOIN late USING (user_id, item_id)")
    popular = value("""WITH items AS (SELECT item_id, count(*) AS n FROM early GROUP BY 1 ORDER BY n DESC LIMIT 3000),
        unseen AS (SELECT u.user_id, i.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC) AS k
                   FROM (SELECT DISTINCT user_id FROM early SEMI JOIN late USING (user_id)) u, items i ANTI JOIN early e ON e.user_id = u.user_id AND e.item_id = i.item_id)
        SELECT count(*) FROM unseen SEMI JOIN late USING (user_id, item_id) WHERE k <= 10""")
    assert popular < 100 or hits >= popular / 2
