"""Whom a campaign addresses: how likely each user is to buy on the next day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.shop import behavior_events
from eventlens.session import materialize

COUNTED = ["all", "pv", "cart", "fav", "buy"]


def user_histories(days: DataFrame, cutoffs: list) -> DataFrame:
    """What was known of each user at the start of each cutoff day, and whether they bought on it.

    ``days`` has one row per user and active day. Counts enter as logarithms, once over the whole past and once over
    the day before, beside the number of active days and the days since the last one.
    """
    known = days.withColumn("cutoff", F.explode(F.array(*[F.lit(day) for day in cutoffs]))).where("day <= cutoff")
    past, day_before = F.col("day") < F.col("cutoff"), F.col("day") == F.date_sub("cutoff", 1)
    total = lambda name, when: F.log1p(F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast("double"))
    rows = known.groupBy("user_id", "cutoff").agg(
        F.max(F.when(past, F.col("day"))).alias("last_day"), F.log1p(F.count_if(past).cast("double")).alias("active_days"),
        F.max(F.when(~past & (F.col("buy") > 0), 1.0).otherwise(0.0)).alias("bought"),
        *[total(name, past).alias(f"{name}_before") for name in COUNTED], *[total(name, day_before).alias(f"{name}_day_before") for name in COUNTED])
    return rows.where("last_day IS NOT NULL").withColumn("away", F.log1p(F.date_diff("cutoff", "last_day").cast("double"))).drop("last_day")


def purchase_likelihood(spark: SparkSession, data_dir: str, learned_days: int = 7) -> DataFrame:
    """Each user's likelihood to buy on the last day of the feed, told from the days before it: ``(user_id, likelihood)``.

    A logistic regression learns from the ``learned_days`` days before the last one who bought on each of them, given
    what was known the evening before. Nothing that happens on the last day is used, so it can tell how good the
    likelihoods are. With a single earlier day there is nothing to learn from, and every user gets the share of
    users who bought on it.
    """
    events = behavior_events(spark, data_dir).withColumn("day", F.to_date("ts"))
    last = events.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "user_id string, likelihood double")
    count = lambda name: F.count_if(F.col("behavior") == name).alias(name)
    days = events.where(F.col("day") < F.lit(last)).groupBy("user_id", "day").agg(F.count("*").alias("all"), *map(count, COUNTED[1:]))
    histories = materialize(user_histories(days, [last - timedelta(days=k) for k in range(learned_days + 1)]))
    learned, scored = histories.where(F.col("cutoff") < F.lit(last)), histories.where(F.col("cutoff") == F.lit(last))
    if learned.isEmpty():
        share = scored.agg(F.avg(F.when(F.col("buy_before") > 0, 1.0).otherwise(0.0))).first()[0]
        return scored.select("user_id", F.lit(share).cast("double").alias("likelihood"))
    inputs = [c for c in histories.columns if c not in ("user_id", "cutoff", "bought")]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="inputs"),
                             LogisticRegression(featuresCol="inputs", labelCol="bought", regParam=0.01, maxIter=50)]).fit(learned)
    return model.transform(scored).select("user_id", F.round(vector_to_array("probability")[1], 6).alias("likelihood"))
