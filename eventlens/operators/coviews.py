"""How many users two items share, and what follows from it for similar items and recommendations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize, ship_package

#: Items of one user that are paired up in one row; a busy user's items are cut into several such sets.
SET_SIZE = 256
#: Parts into which items with equally many viewers are cut to number them.
RANK_PARTS = 64
#: Items with more viewers than this are compared with each other by pairs, as one task would have to read most users for them.
POPULAR = 1000
#: Viewed items of all users for each block of items that one task compares with the others.
BLOCK_PAIRS = 300_000
#: Pairs of items that a task counts at once.
CHUNK = 500_000


def shared_viewers(pairs: DataFrame, set_size: int = SET_SIZE) -> DataFrame:
    """``a, b, shared``: for any two items with a common user, ``a < b``, how many they have.

    ``pairs`` holds distinct ``user_id, item_id``. Each user's items are cut into sets of about ``set_size``, and
    sets are paired in rows of their own, so the busiest user is spread over many tasks. Counts are combined
    before they are shuffled, so a popular item isn't sent once per viewer.
    """
    sizes = pairs.groupBy("user_id").agg(F.ceil(F.count("*") / set_size).alias("_sets"))
    # Without dealing them out again, all rows of a user would stay in the task that joined them.
    sets = (pairs.join(sizes, "user_id").withColumn("_set", F.pmod(F.xxhash64("item_id"), "_sets")).repartition("user_id", "_set")
            .groupBy("user_id", "_sets", "_set").agg(F.collect_list("item_id").alias("_items")))
    sets = materialize(sets)
    own = sets.select(F.col("_items").alias("_left"), F.col("_items").alias("_right"))
    others = sets.where("_sets > 1").select("user_id", F.col("_set").alias("_other"), F.col("_items").alias("_right"))
    across = (sets.where("_sets > 1").join(others, "user_id").where("_set < _other").repartition("user_id", "_set", "_other")
              .select(F.col("_items").alias("_left"), "_right"))
    both = across.unionByName(across.select(F.col("_right").alias("_left"), F.col("_left").alias("_right"))).unionByName(own)
    return (both.select(F.explode("_left").alias("a"), "_right").select("a", F.explode("_right").alias("b")).where("a < b")
            .groupBy("a", "b").agg(F.count("*").alias("shared")))


def numbered(pairs: DataFrame, popular: int = POPULAR) -> DataFrame:
    """``item_id, item, viewers``: a number for each item, in the order of the ids as text. Those of popular items are odd."""
    items = pairs.groupBy("item_id").agg(F.count("*").alias("viewers")).repartitionByRange("item_id").sortWithinPartitions("item_id")
    items = materialize(items.withColumn("_at", F.monotonically_increasing_id()))
    # These ids hold the partition in their upper 31 bits and count its rows in the others.
    items = items.select("item_id", "viewers", F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND(2 ** 33 - 1).alias("_row"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = items.groupBy("_part").agg((F.max("_row") + 1).alias("_size")).select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_row")
    return items.join(F.broadcast(parts), "_part").select("item_id", (place * 2 + (F.col("viewers") > popular).cast("int")).cast("int").alias("item"), "viewers")


def _top(item: np.ndarray, other: np.ndarray, shared: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Each item's ``n`` rows with most shared viewers, ties by the other's number."""
    order = np.lexsort((other, -shared, item))
    ranked = item[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < n]
    return item[order], other[order], shared[order]


def _closest_of_block(lists: pa.ListArray, block: int, blocks: int, n: int, chunk: int) -> tuple[np.ndarray, ...]:
    """``item, other, shared`` for the block's items, and for popular items as far as the others are in this block."""
    sizes, values = np.asarray(lists.value_lengths()).astype(np.int64), np.asarray(lists.flatten()).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    own = np.flatnonzero((values % 2 == 0) & (values // 2 % blocks == block))
    own = own[np.argsort(values[own], kind="stable")]
    items, users = values[own], np.repeat(np.arange(len(sizes)), sizes)[own]
    sizes, starts = sizes[users], starts[users]
    before = np.cumsum(sizes) - sizes
    # Chunks end between items, so each item's counts are whole.
    first = np.flatnonzero(np.diff(items, prepend=-1))
    cuts = [*first[np.flatnonzero(np.diff(before[first] // chunk, prepend=-1))], len(items)]
    found, popular = [], (np.empty(0, np.int64),) * 3
    for low, high in zip(cuts, cuts[1:]):
        size = sizes[low:high]
        at = np.arange(size.sum()) + np.repeat(starts[low:high] - before[low:high] + before[low], size)
        both, shared = np.unique(np.repeat(items[low:high], size) << 32 | values[at], return_counts=True)
        item, other = both >> 32, both & (2 ** 32 - 1)
        apart = item != other
        item, other, shared = item[apart], other[apart], shared[apart]
        known = other % 2 == 1
        popular = _top(*(np.concatenate(x) for x in zip(popular, (other[known], item[known], shared[known]))), n)
        # Most pairs share one viewer; of these only an item's first can be among its closest.
        ones, group = np.cumsum(shared == 1), np.searchsorted(item, item)
        few = (shared > 1) | (ones - ones[group] + (shared[group] == 1) <= n)
        found.append(_top(item[few], other[few], shared[few], n))
    return tuple(np.concatenate(x) for x in zip(popular, *found))


def closest(pairs: DataFrame, n: int, block_pairs: int = BLOCK_PAIRS, chunk: int = CHUNK) -> DataFrame:
    """``item, rank, other, shared``: each item's ``n`` others with most shared viewers, ties by number.

    ``pairs`` holds distinct ``user_id, item`` with the numbers of ``numbered``. Items are dealt out to blocks, and
    each user's list goes once to every block that has an item of it. There, items are counted against all others and
    only the closest leave the task, so pairs of items aren't shuffled. Popular items get their counts with each other
    from ``shared_viewers`` and the rest from the others' blocks.
    """
    ship_package(pairs.sparkSession)
    blocks = -(-pairs.count() // block_pairs) or 1
    lists = pairs.groupBy("user_id").agg(F.collect_list("item").alias("_items"))
    blocks_of = F.array_distinct(F.transform(F.filter("_items", lambda i: i % 2 == 0), lambda i: F.floor(i / 2) % blocks))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        found = _closest_of_block(pa.concat_arrays(table.column("_items").chunks), key[0].as_py(), blocks, n, chunk)
        return pa.table(dict(zip(("item", "other", "shared"), found)))

    rest = lists.select(F.explode(blocks_of).alias("_block"), "_items").groupBy("_block").applyInArrow(count, "item long, other long, shared long")
    known = shared_viewers(pairs.where("item % 2 = 1").select("user_id", F.col("item").alias("item_id")))
    known = known.select(F.col("a").cast("long").alias("item"), F.col("b").cast("long").alias("other"), "shared")
    found = rest.unionByName(known).unionByName(known.select(F.col("other").alias("item"), F.col("item").alias("other"), "shared"))
    # Items are of the type in ``pairs`` before the window deals them out, so a join by item needs no further shuffle.
    found = found.select(F.col("item").cast("int"), F.col("other").cast("int"), "shared")
    order = Window.partitionBy("item").orderBy(F.desc("shared"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("item", "rank", "other", "shared")


def popularity(pairs: DataFrame) -> DataFrame:
    """``item_id, viewers, place``: items numbered from 1, those with most viewers first.

    Items with equally many viewers, most of a long tail, are numbered in parts, so no task orders them all.
    """
    items = pairs.groupBy("item_id").agg(F.count("*").alias("viewers")).withColumn("_part", F.pmod(F.xxhash64("item_id"), F.lit(RANK_PARTS)))
    items = materialize(items)
    parts = items.groupBy("viewers", "_part").agg(F.count("*").alias("_size"))
    # One row for each number of viewers that occurs and part: a few thousand at most for each million viewers of an item.
    before = Window.orderBy(F.desc("viewers"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("viewers", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("viewers", "_part").orderBy("item_id")
    return items.join(parts, ["viewers", "_part"]).select("item_id", "viewers", (F.row_number().over(inside) + F.col("_before")).alias("place"))


def popular_unseen(pairs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``user_id, item_id, viewers``: for each user the ``n`` most popular items among those not viewed.

    A user's viewed items leave gaps in the numbering of ``popularity``; the first ``n`` places in gaps are taken.
    """
    total = items.count()
    seen = pairs.join(items, "item_id").select("user_id", "place").unionByName(
        pairs.select("user_id").distinct().withColumn("place", F.lit(0).cast("long")))
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = seen.select("user_id", "place", F.lead("place", 1, total + 1).over(by_place).alias("_next"),
                       (F.col("place") - F.row_number().over(by_place) + 1).alias("_unseen"))
    last = F.least(F.col("_next") - 1, F.col("place") + n - F.col("_unseen"))
    gaps = gaps.where((F.col("_unseen") < n) & (last > F.col("place")))
    return (gaps.select("user_id", F.explode(F.sequence(F.col("place") + 1, last)).alias("place"))
            .join(items, "place").select("user_id", "item_id", "viewers"))


def recommend(pairs: DataFrame, n: int = 10, neighbours: int = 20) -> DataFrame:
    """``user_id, rank, item_id, score``: ``n`` items for each user that this user hasn't viewed, or all if fewer.

    An item scores the share of users who view it, plus, for each item the user viewed, the share of its viewers
    who also view this one, as far as it is among that item's closest ``neighbours``. Only those and the most
    popular unseen items are scored. Shares are kept in millionths, so that sums don't depend on their order.
    """
    pairs = materialize(pairs.select("user_id", "item_id").distinct())
    users = max(pairs.select("user_id").distinct().count(), 1)
    items = materialize(popularity(pairs))
    share = lambda part, whole: F.round(part * 1e6 / whole).cast("int")
    names = materialize(numbered(pairs.where("item_id IS NOT NULL")))
    seen = materialize(pairs.where("user_id IS NOT NULL").join(names, "item_id").select("user_id", "item"))
    of, to = names.select("item", F.col("viewers").alias("_of")), names.select(F.col("item").alias("other"), F.col("viewers").alias("_to"))
    close = closest(seen, neighbours).join(of, "item").join(to, "other").select(
        "item", "other", share(F.col("shared"), F.col("_of")).alias("_score"), share(F.col("_to"), F.lit(users)).alias("_base"))
    # An item stands in its own list without a score: that tells which items a user has viewed.
    close = close.unionByName(names.select("item", F.col("item").alias("other"), F.lit(None).cast("int").alias("_score"), F.lit(0).alias("_base")))
    # Lists travel to the users whole and are only taken apart there.
    close = close.groupBy("item").agg(F.collect_list(F.struct("other", "_score", "_base")).alias("_close")).select(
        "item", *(F.col(f"_close.{c}").alias(c) for c in ("other", "_score", "_base")))
    alike = seen.join(close, "item").select("user_id", "other", "_score", "_base").repartition("user_id")
    alike = alike.select("user_id", F.explode(F.arrays_zip("other", "_score", "_base")).alias("_to")).select("user_id", "_to.*")
    alike = alike.groupBy("user_id", F.col("other").alias("item")).agg(
        F.sum("_score").alias("_score"), F.max("_base").alias("_base"), F.count_if(F.col("_score").isNull()).alias("_seen")).where("_seen = 0")
    best = Window.partitionBy("user_id").orderBy(F.desc(F.col("_score") + F.col("_base")), "item")
    alike = (alike.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= n)
             .join(names, "item").select("user_id", "item_id", "_score", "_base"))
    popular = popular_unseen(pairs, items, n).select("user_id", "item_id", F.lit(0).cast("long").alias("_score"), share(F.col("viewers"), F.lit(users)).alias("_base"))
    scored = alike.unionByName(popular).groupBy("user_id", "item_id").agg(((F.sum("_score") + F.max("_base")) / 1e6).alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "item_id", "score")
