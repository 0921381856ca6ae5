"""Current state of an append-only change log.

A log holds every stored version of every row, with repeats from overlapping and replayed loads.
The current row of a key is the version with the greatest ``changed``, then the greatest
``load_id``; identical copies count once, and a late version (an older ``changed`` loaded after a
newer one) never wins.

``row_number() == 1`` over ``partitionBy(key)`` lets Spark put a partial ``WindowGroupLimit`` in
front of the shuffle, so each map task forwards at most one row per key: a key with millions of
versions costs no more shuffle than a key with one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_state(log: DataFrame, key: str | list[str] = "rid", version: tuple[str, ...] = ("changed", "load_id"),
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the newest version by ``version`` (all descending)."""
    order = [F.col(c).desc_nulls_last() for c in version]
    w = Window.partitionBy(key).orderBy(*order)
    out = log.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1")
    return out.drop("_version_rank", *drop)
