"""Window join of the grade and salary feeds, keyed by person name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.joins import window_join
from eventlens.sources.feeds import millis_ts, read_feed


def grade_salary_window_join(spark: SparkSession, data_dir: str, size: str = "200 milliseconds") -> DataFrame:
    """All grade/salary pairs with equal name in the same tumbling window (m x n per name and window)."""
    grades = read_feed(spark, data_dir, "grade_feed").select(
        "name", F.col("seq").alias("grade_seq"), "grade", millis_ts("epoch_ms").alias("ts"))
    salaries = read_feed(spark, data_dir, "salary_feed").select(
        "name", F.col("seq").alias("salary_seq"), "salary", millis_ts("epoch_ms").alias("ts"))
    joined = window_join(grades, salaries, ["name"], size)
    return joined.select("name", "window_start", "window_end", "grade_seq", "grade", "salary_seq", "salary")


GRADE_SALARY_WINDOW_JOIN_SQL = """
SELECT g.name, make_timestamp((g.epoch_ms // 200) * 200 * 1000) AS window_start,
       make_timestamp((g.epoch_ms // 200 + 1) * 200 * 1000) AS window_end,
       g.seq AS grade_seq, g.grade, s.seq AS salary_seq, s.salary
FROM grade_feed g JOIN salary_feed s ON g.name = s.name AND g.epoch_ms // 200 = s.epoch_ms // 200
"""
