"""Shop traffic jobs over the user-behaviour feed: trending items and categories, page views,
unique visitors and user sessions.

A page view is a row whose ``behavior`` is exactly ``'pv'`` (case and spaces matter) and whose
``epoch_s`` is set; redelivered and late rows count like any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_page_view
from eventlens.operators.topn import top_n_per_window
from eventlens.operators.windows import flatten_window, pane_sliding_sum, session_window, tumbling_window
from eventlens.sources.feeds import read_feed, seconds_ts
from eventlens.sources.sinks import stored


def behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows with a timestamp; rows without ``epoch_s`` have no event time."""
    df = read_feed(spark, data_dir, "behavior_log")
    return df.where(F.col("epoch_s").isNotNull()).withColumn("ts", seconds_ts("epoch_s"))


def page_views(behavior: DataFrame) -> DataFrame:
    """Keep page views: ``behavior = 'pv'`` exactly."""
    return behavior.where(is_page_view())


def item_view_counts_of(views: DataFrame, key: str = "item_id", size: str = "1 hour",
                        slide: str = "5 minutes") -> DataFrame:
    """Views per ``key`` and sliding window (pane-shared fan-out)."""
    return pane_sliding_sum(views, [key], {"views": F.lit(1)}, size, slide)


def hot_of(views: DataFrame, key: str, n: int, size: str, slide: str) -> DataFrame:
    counts = item_view_counts_of(views, key, size, slide)
    return top_n_per_window(counts, key, "views", n)


def item_view_counts(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Page views per item in each 1-hour window sliding every 5 minutes."""
    return item_view_counts_of(page_views(behavior_events(spark, data_dir)), "item_id", size, slide)


def hot_items(spark: SparkSession, data_dir: str, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
              output: str | None = None) -> DataFrame:
    """Top ``n`` most viewed items per sliding window: ``(window_end, rank, item_id, views)``.

    Ties on views are broken by item id ascending as text; ranks start at 1. The ranked rows are
    written to ``output``, or without a path under the session's checkpoint folder.
    """
    return stored(hot_of(page_views(behavior_events(spark, data_dir)), "item_id", n, size, slide), output, "hot_items")


def hot_categories(spark: SparkSession, data_dir: str, n: int = 3, size: str = "1 hour",
                   slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` most viewed categories per sliding window; views without a category are left out."""
    views = page_views(behavior_events(spark, data_dir)).where(F.col("category_id").isNotNull())
    return hot_of(views, "category_id", n, size, slide)


def _hourly(views: DataFrame, aggs: list[Column], size: str = "1 hour") -> DataFrame:
    return tumbling_window(views, [], aggs, size)


def page_views_hourly(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Page views per hour: ``(window_start, window_end, pv)``."""
    return _hourly(page_views(behavior_events(spark, data_dir)), [F.count(F.lit(1)).alias("pv")], size)


def views_per_user_hour(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Views per (hour, user): the first level of the exact distinct count, combined map-side."""
    views = page_views(behavior_events(spark, data_dir))
    return views.groupBy(F.window("ts", size).alias("window"), "user_id").agg(F.count(F.lit(1)).alias("_views"))


def unique_visitors_hourly(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Exact distinct viewing users per hour: ``(window_start, window_end, uv)``.

    Two aggregation levels: (hour, user) pairs, then pairs per hour. Each level combines rows
    map-side before its shuffle, so the exchanges carry at most one row per pair per task.
    """
    pairs = views_per_user_hour(spark, data_dir, size)
    return flatten_window(pairs.groupBy("window").agg(F.count("user_id").alias("uv")))


def hourly_traffic(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Page views and exact unique visitors side by side per hour (same two levels)."""
    pairs = views_per_user_hour(spark, data_dir, size)
    return flatten_window(pairs.groupBy("window").agg(F.sum("_views").cast("long").alias("pv"),
                                                      F.count("user_id").alias("uv")))


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error for large counts.
SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Aggregate: HyperLogLog estimate of the distinct values of ``col``.

    The sketch keeps exact lists of hashed values while a group is small, so small groups are
    counted exactly and take little memory; large groups switch to a fixed-size sketch. Sketches
    merge, so the shuffle carries one sketch per group and task, whatever the number of values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_unique_visitors(spark: SparkSession, data_dir: str, size: str = "1 hour",
                           lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewing users per hour: ``(window_start, window_end, uv_approx)``."""
    return _hourly(page_views(behavior_events(spark, data_dir)),
                   [distinct_estimate("user_id", lg_k).alias("uv_approx")], size)


def approx_item_reach(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewing users per item and UTC day: ``(day, item_id, reach_approx)``."""
    views = page_views(behavior_events(spark, data_dir))
    return (views.groupBy(F.to_date("ts").alias("day"), "item_id")
            .agg(distinct_estimate("user_id", lg_k).alias("reach_approx")))


def user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per-user sessions closed by ``gap`` of inactivity, with event, view and purchase counts."""
    events = behavior_events(spark, data_dir)
    measures = {"events": F.lit(1),
                "views": F.when(F.col("behavior") == "pv", 1).otherwise(0),
                "buys": F.when(F.col("behavior") == "buy", 1).otherwise(0)}
    return session_window(events, ["user_id"], measures, gap)


# Oracle SQL (DuckDB) over the raw feeds, used by the tests as an independent statement of each
# job's result. Times are built as naive UTC timestamps from epoch microseconds.

PAGE_VIEWS_CTE = """
views AS (
  SELECT user_id, item_id, category_id, epoch_s
  FROM behavior_log WHERE behavior = 'pv' AND epoch_s IS NOT NULL
)"""

ITEM_VIEW_COUNTS_SQL = f"""
WITH {PAGE_VIEWS_CTE},
fanned AS (
  SELECT item_id, (epoch_s // 300 + i) * 300 AS end_s
  FROM views, range(1, 13) AS r(i)
)
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS views
FROM fanned GROUP BY end_s, item_id
"""

HOT_ITEMS_SQL = f"""
WITH {PAGE_VIEWS_CTE},
fanned AS (
  SELECT item_id, (epoch_s // 300 + i) * 300 AS end_s FROM views, range(1, 13) AS r(i)
),
counts AS (SELECT end_s, item_id, count(*) AS views FROM fanned GROUP BY end_s, item_id),
ranked AS (
  SELECT end_s, item_id, views,
         row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id ASC) AS rank
  FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3
"""

HOT_CATEGORIES_SQL = f"""
WITH {PAGE_VIEWS_CTE},
fanned AS (
  SELECT category_id, (epoch_s // 300 + i) * 300 AS end_s
  FROM views, range(1, 13) AS r(i) WHERE category_id IS NOT NULL
),
counts AS (SELECT end_s, category_id, count(*) AS views FROM fanned GROUP BY end_s, category_id),
ranked AS (
  SELECT end_s, category_id, views,
         row_number() OVER (PARTITION BY end_s ORDER BY views DESC, category_id ASC) AS rank
  FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, category_id, views
FROM ranked WHERE rank <= 3
"""

PAGE_VIEWS_HOURLY_SQL = f"""
WITH {PAGE_VIEWS_CTE}
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM views GROUP BY epoch_s // 3600
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
WITH {PAGE_VIEWS_CTE}
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM views GROUP BY epoch_s // 3600
"""

HOURLY_TRAFFIC_SQL = f"""
WITH {PAGE_VIEWS_CTE}
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views GROUP BY epoch_s // 3600
"""

USER_SESSIONS_SQL = """
WITH ev AS (
  SELECT user_id, behavior, epoch_s FROM behavior_log WHERE epoch_s IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) <= 1800
                 THEN 0 ELSE 1 END AS starts
  FROM ev
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY epoch_s
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp((max(epoch_s) + 1800) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, sid
"""


def category_conversion_hourly(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Shop funnel per item category and hour: views, carts, favourites and purchases, and the
    purchase-per-view rate (NULL without views). Rows without a category are left out."""
    events = behavior_events(spark, data_dir).where(F.col("category_id").isNotNull())

    def count_of(value: str):
        return F.count(F.when(F.col("behavior") == value, 1))

    out = tumbling_window(events, ["category_id"], [count_of("pv").alias("views"), count_of("cart").alias("carts"),
                                                    count_of("fav").alias("favs"), count_of("buy").alias("buys")], size)
    rate = F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    return out.select("window_start", "window_end", "category_id", "views", "carts", "favs", "buys",
                      rate.alias("buy_rate"))


CATEGORY_CONVERSION_HOURLY_SQL = """
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, category_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs, count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM behavior_log WHERE epoch_s IS NOT NULL AND category_id IS NOT NULL
GROUP BY epoch_s // 3600, category_id
"""
