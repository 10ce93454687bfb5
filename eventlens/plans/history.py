"""The cleaned history of user actions: one row per action, however often and however spelled it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import ascii_lower
from eventlens.session import scratch_path
from eventlens.sources.feeds import read_feed, seconds_ts
from eventlens.sources.sinks import stored, write_table

BEHAVIORS = ["pv", "cart", "fav", "buy"]


def clean_behavior_history(spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """One row per action: ``(seq, user_id, item_id, category_id, behavior, ts)``.

    Spaces around a behaviour and its case don't matter. Rows with an unknown behaviour or without a time go to
    ``quarantine`` as they came. Of repeated deliveries the first stays; a missing category is taken from the newest
    row that names one for the item. The history is written to ``output``, one folder per UTC day. Without paths both
    tables go under the session's checkpoint folder.
    """
    rows = read_feed(spark, data_dir, "behavior_log")
    cleaned = ascii_lower(F.trim("behavior"))
    valid = F.coalesce(cleaned.isin(BEHAVIORS) & F.col("epoch_s").isNotNull(), F.lit(False))
    write_table(rows.where(~valid), quarantine or scratch_path(spark, "rejected_behavior"))

    actions = rows.where(valid).groupBy("user_id", "item_id", cleaned.alias("behavior"), "epoch_s").agg(
        F.min(F.struct("seq", "category_id")).alias("kept"))
    named = rows.where("category_id IS NOT NULL").groupBy("item_id").agg(F.max_by("category_id", "seq").alias("item_category"))
    history = actions.join(named, "item_id", "left").select(
        "kept.seq", "user_id", "item_id", F.coalesce("kept.category_id", "item_category").alias("category_id"), "behavior", seconds_ts("epoch_s").alias("ts"))
    # Rebalancing by day gives few files per folder and still splits a busy day.
    by_day = history.withColumn("day", F.to_date("ts")).hint("rebalance", "day")
    return stored(by_day, output, "behavior_history", ["day"]).drop("day")


CLEAN_BEHAVIOR_HISTORY_SQL = """
WITH c AS (SELECT *, translate(trim(behavior, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b FROM behavior_log),
k AS (SELECT * FROM c WHERE epoch_s IS NOT NULL AND b IN ('pv', 'cart', 'fav', 'buy')
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id, b, epoch_s ORDER BY seq) = 1),
n AS (SELECT item_id, category_id FROM behavior_log WHERE category_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1)
SELECT seq, user_id, k.item_id, coalesce(k.category_id, n.category_id) AS category_id, b AS behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM k LEFT JOIN n ON n.item_id = k.item_id
"""
