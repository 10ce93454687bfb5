"""What users do over time: profiles, loyalty, abandoned carts, the way to a purchase, and uninstalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us
from eventlens.operators.segments import bucket_segments
from eventlens.plans.shop import behavior_events
from eventlens.sources.feeds import read_feed
from eventlens.sources.lines import ingest_user_behavior, read_text_lines
from eventlens.sources.sinks import write_table


def profiles_of(events: DataFrame) -> DataFrame:
    """One profile per user from behaviour events: first and last time, active days, actions by kind, and the
    category with most views (ties to the smallest as text)."""
    number = lambda name, behavior: F.count_if(F.col("behavior") == behavior).alias(name)
    days = events.groupBy("user_id", "category_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), number("views", "pv"), number("carts", "cart"), number("favourites", "fav"), number("purchases", "buy"))
    total = lambda name: F.sum(name).alias(name)
    # By category first: what is left per user is small, even for the busiest one.
    categories = days.groupBy("user_id", "category_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.collect_set("day").alias("days"), *map(total, ("views", "carts", "favourites", "purchases")))
    liked = F.when((F.col("views") > 0) & F.col("category_id").isNotNull(), F.struct((-F.col("views")).alias("n"), "category_id"))
    return categories.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("long").alias("active_days"),
        *map(total, ("views", "carts", "favourites", "purchases")), F.min(liked)["category_id"].alias("top_category"))


def user_profiles(spark: SparkSession, lines_path: str, output: str, quarantine: str) -> DataFrame:
    """Read 'user_id,item_id,category_id,behavior,epoch_s' text files and write a table of user profiles.

    Identical lines are redeliveries and count once. Lines that can't be read go to ``quarantine``. The
    profiles are returned as written to ``output``.
    """
    parsed = ingest_user_behavior(read_text_lines(spark, lines_path), "value")
    write_table(parsed.quarantine, quarantine)
    write_table(profiles_of(parsed.rows.distinct()), output)
    return spark.read.parquet(output)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first activity, the share of users active again so many days later:
    ``(cohort_day, days_later, cohort_users, active_users, retention)``."""
    days = behavior_events(spark, data_dir).select("user_id", F.to_date("ts").alias("day")).distinct()
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = first.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count("*").alias("active_users"))
    # All users of a cohort are active on its first day.
    users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_later", users.alias("cohort_users"), "active_users").withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items put into the cart and not bought afterwards: ``(user_id, item_id, carted_ts)``."""
    last = behavior_events(spark, data_dir).where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "seq", "behavior")).alias("last"))
    return last.where("last.behavior = 'cart'").select("user_id", "item_id", F.col("last.ts").alias("carted_ts"))


def conversion_funnel_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per session, whether a cart and a purchase came after its first page view:
    ``(user_id, session_start, viewed, reached_cart, reached_purchase)``.

    Order within a session is told by the first view and the last cart and purchase, which combine like any
    minimum and maximum: first per user and stretch of time, then per session.
    """
    us, wide = F.unix_micros("ts"), duration_us(gap)
    moment = lambda behavior: F.when(F.col("behavior") == behavior, F.struct("ts", "seq"))
    parts = behavior_events(spark, data_dir).groupBy("user_id", (us - F.pmod(us, F.lit(wide))).alias("_bkt")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), F.min(moment("pv")).alias("view"), F.max(moment("cart")).alias("cart"), F.max(moment("buy")).alias("buy"))
    sessions = bucket_segments(parts, ["user_id"], wide).groupBy("user_id", "_segment").agg(
        F.min("_first").alias("start"), F.min("view").alias("view"), F.max("cart").alias("cart"), F.max("buy").alias("buy"))
    after = lambda event: F.coalesce(F.col(event) > F.col("view"), F.lit(False))
    return sessions.select("user_id", F.timestamp_micros("start").alias("session_start"), F.col("view").isNotNull().alias("viewed"),
                           after("cart").alias("reached_cart"), after("buy").alias("reached_purchase"))


def channel_uninstalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel of users' first active action, how many uninstalled later:
    ``(channel, users, uninstalled_users, uninstall_rate)``."""
    removed = F.col("behavior") == "UNINSTALL"
    users = read_feed(spark, data_dir, "app_marketing").groupBy("user_id").agg(
        F.min(F.when(~removed, F.struct("epoch_ms", "seq", "channel"))).alias("first"), F.max(F.when(removed, F.struct("epoch_ms", "seq"))).alias("gone"))
    left = F.col("gone") > F.struct("first.epoch_ms", "first.seq")
    out = users.where("first IS NOT NULL").groupBy("first.channel").agg(F.count("*").alias("users"), F.count_if(left).alias("uninstalled_users"))
    return out.withColumn("uninstall_rate", F.col("uninstalled_users") / F.col("users"))


USER_PROFILES_SQL = """
WITH b AS (SELECT DISTINCT user_id, nullif(item_id, '') AS item_id, nullif(category_id, '') AS category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
           FROM behavior_log WHERE epoch_s IS NOT NULL),
liked AS (SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS rank
          FROM b WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2)
SELECT b.user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS active_days, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'fav') AS favourites, count(*) FILTER (behavior = 'buy') AS purchases,
       any_value(l.category_id) AS top_category
FROM b LEFT JOIN liked l ON l.user_id = b.user_id AND rank = 1 GROUP BY b.user_id
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM behavior_log WHERE epoch_s IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1), n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY 1, 2, 3
"""

ABANDONED_CARTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, seq DESC) AS k
           FROM behavior_log WHERE epoch_s IS NOT NULL AND behavior IN ('cart', 'buy'))
SELECT user_id, item_id, make_timestamp(epoch_s * 1000000) AS carted_ts FROM r WHERE k = 1 AND behavior = 'cart'
"""

CONVERSION_FUNNEL_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER w <= 1800 THEN 0 ELSE 1 END AS opens FROM behavior_log WHERE epoch_s IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS session FROM g),
v AS (SELECT *, coalesce(bool_or(behavior = 'pv') OVER (PARTITION BY user_id, session ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS seen FROM s)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, coalesce(bool_or(behavior = 'pv'), false) AS viewed,
       coalesce(bool_or(behavior = 'cart' AND seen), false) AS reached_cart, coalesce(bool_or(behavior = 'buy' AND seen), false) AS reached_purchase
FROM v GROUP BY user_id, session
"""

CHANNEL_UNINSTALLS_SQL = """
WITH f AS (SELECT user_id, channel, epoch_ms, seq FROM app_marketing WHERE behavior <> 'UNINSTALL'
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) = 1),
u AS (SELECT f.user_id, f.channel, EXISTS (SELECT 1 FROM app_marketing a WHERE a.user_id = f.user_id AND a.behavior = 'UNINSTALL' AND (a.epoch_ms, a.seq) > (f.epoch_ms, f.seq)) AS gone FROM f)
SELECT channel, count(*) AS users, count(*) FILTER (gone) AS uninstalled_users, count(*) FILTER (gone) / count(*) AS uninstall_rate FROM u GROUP BY channel
"""
