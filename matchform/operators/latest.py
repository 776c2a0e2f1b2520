"""Keeping one row per key: the latest, or the first under a given ordering.

These are aggregations, not ranking windows. Spark combines ``max_by``/``min_by`` on the map
side before the shuffle, so a key repeated any number of times (a page fetched again and again,
a route requested daily) sends one row per map task, and no task ever sorts all copies of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], ordering: Column) -> DataFrame:
    """One row per ``keys`` group: the row with the smallest ``ordering`` (ties arbitrary).

    ``ordering`` should never be null (wrap nullable parts in a struct); the output keeps the
    columns of ``df`` in their order.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), ordering).alias("_first"))
    return picked.select(*keys, "_first.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per ``keys`` group: the row with the greatest ``order``; a null ``order`` ranks last."""
    newest_first = F.struct(F.col(order).isNull(), -F.unix_micros(F.col(order).cast("timestamp")))
    return first_per_key(df, keys, newest_first)
