"""What to show next: items that go together, and items for each user's own page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import coviews
from eventlens.plans.shop import behavior_events, page_views
from eventlens.session import materialize


def also_viewed_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each item the ``n`` others with most shared viewers: ``(item_id, rank, also_viewed, shared_viewers)``."""
    pairs = page_views(behavior_events(spark, data_dir)).select("user_id", "item_id").where("user_id IS NOT NULL AND item_id IS NOT NULL")
    pairs = materialize(pairs.distinct())
    items = materialize(coviews.numbered(pairs))
    close = coviews.closest(materialize(pairs.join(items, "item_id").select("user_id", "item")), n)
    others = items.select(F.col("item").alias("other"), F.col("item_id").alias("also_viewed"))
    return close.join(items, "item").join(others, "other").select("item_id", "rank", "also_viewed", F.col("shared").alias("shared_viewers"))


def item_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``n`` items not viewed yet for every user, learned from all days before the last: ``(user_id, rank, item_id, score)``.

    The last day with a page view is left out, so that its views can tell how good the recommendations are.
    """
    views = page_views(behavior_events(spark, data_dir)).withColumn("day", F.to_date("ts"))
    last = views.agg(F.max("day")).first()[0]
    return coviews.recommend(views.where(F.col("day") < F.lit(last).cast("date")), n)


ALSO_VIEWED_ITEMS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL),
shared AS (SELECT a.item_id, b.item_id AS also_viewed, count(*) AS shared_viewers
           FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY shared_viewers DESC, also_viewed) AS INTEGER) AS rank,
                  also_viewed, shared_viewers FROM shared)
SELECT * FROM ranked WHERE rank <= 3
"""
