"""Row predicates shared by the jobs, as Column expressions (they push down into Parquet scans)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_page_view(behavior: str = "behavior") -> Column:
    """``behavior = 'pv'`` exactly: case and surrounding spaces matter, NULL is not a view."""
    return F.col(behavior) == "pv"


def is_active_action(behavior: str = "behavior") -> Column:
    """A marketing action other than an uninstall: set and not exactly ``'UNINSTALL'``."""
    return F.col(behavior) != "UNINSTALL"


def is_payment(event_type: str = "event_type", tx_id: str = "tx_id") -> Column:
    """A ``pay`` order event carrying a transaction id (NULL and empty ids are left out)."""
    return (F.col(event_type) == "pay") & (F.col(tx_id) != "")


def project_events(df: DataFrame, *cols: str | Column, **constants) -> DataFrame:
    """Keep the named fields and add constant columns (``name=value``)."""
    return df.select(*cols, *[F.lit(v).alias(k) for k, v in constants.items()])
