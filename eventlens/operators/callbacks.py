"""Extension points for user code, each on Spark's vectorised Python paths.

* ``map_udf``       - a scalar function over pandas Series (Arrow batches) inside select/where.
* ``flat_map_udtf`` - zero or more output rows per input row, batch by batch (``mapInPandas``).
* ``window_process`` - a function that sees a key's window and all of its rows (``applyInPandas``);
  each call holds one key's window, so it suits bounded windows, not all-time groups.
* Keyed state machines with deadlines: subclass ``eventlens.operators.rules.Rule`` and run it with
  ``replay_by_key`` (batch) or ``eventlens.streaming.replay.replay_stream`` (streams).

* Accumulators and two-by-two reductions over windows: ``eventlens.operators.accumulate``. Where a Spark
  aggregate Column says the same (``ordered_concat``, ``F.min_by``, sums), pass that to
  ``eventlens.operators.windows``, which stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventlens.session import ship_package


def map_udf(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a vectorised function as a pandas UDF usable in ``select``, ``where`` or ``groupBy``."""
    return F.pandas_udf(fn, return_type)


def flat_map_udtf(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it may return any number of rows per input row."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def window_process(df: DataFrame, keys: list[str], window: Column, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                   schema: StructType | str) -> DataFrame:
    """Call ``fn(key, rows)`` once per key and window; ``rows`` carries ``window_start`` and
    ``window_end``. ``window`` is an ``F.window(...)`` expression."""
    ship_package(df.sparkSession)
    framed = df.withColumn("_w", window).select("*", F.col("_w.start").alias("window_start"),
                                                F.col("_w.end").alias("window_end")).drop("_w")
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(
        lambda key, pdf: fn(key, pdf), schema)
