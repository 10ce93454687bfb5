"""Top-N per window.

``row_number() <= n`` over a window partition is planned by Spark as a ``WindowGroupLimit``: every
map task keeps at most ``n`` rows per group before the shuffle, so a window holding millions of
keys sends only ``n`` candidates per task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_window(counts: DataFrame, key: str, metric: str, n: int, window_col: str = "window_end") -> DataFrame:
    """Keep the ``n`` largest ``metric`` rows per window, ties broken by ``key`` ascending.

    Returns ``(window_col, rank, key, metric)`` with ranks from 1; windows with fewer keys give
    fewer rows.
    """
    order = Window.partitionBy(window_col).orderBy(F.col(metric).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select(window_col, F.col("rank").cast("int").alias("rank"), key, metric))
