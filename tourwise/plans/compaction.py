"""Compaction of the raw change logs.

Overlapping and replayed loads leave copies of the same version in a log. Compaction keeps one row of each set of copies
and stores the log in order of change time, so that the statistics of its files let a change scan skip all but the recent ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise.sources.sinks import Warehouse

#: What a compacted log has besides the columns of the log.
COPY_COLUMNS = ("first_load_id", "copies")


def without_copies(log: DataFrame) -> DataFrame:
    """One row for all rows that agree in every column but ``load_id``.

    It has the greatest ``load_id``, the smallest as ``first_load_id``, and the number of rows as ``copies``. A log that was
    compacted before, with or without newer loads after it, keeps what its rows stand for.
    """
    first, copies = ("first_load_id", F.sum("copies")) if set(COPY_COLUMNS) <= set(log.columns) else ("load_id", F.count("*"))
    same = [c for c in log.columns if c not in ("load_id", *COPY_COLUMNS)]
    return log.groupBy(*same).agg(F.min(first).alias("first_load_id"), F.max("load_id").alias("load_id"), copies.alias("copies"))


def compacted(log: str) -> str:
    """Name of the table that holds a compacted log."""
    return f"compacted_{log}"


def compact_logs(warehouse: Warehouse, logs: dict[str, DataFrame]) -> DataFrame:
    """Write all ``logs`` compacted, make them live in one commit, and list the rows that were kept."""
    entries = []
    for name, log in logs.items():
        version, rows = warehouse.write_version(compacted(name), without_copies(log), sort_by=["changed", "rid"])
        entries.append((compacted(name), version, rows, None))
    warehouse.publish_many(entries)
    return reduce(DataFrame.unionByName, (
        warehouse.read(compacted(name)).select(F.lit(name).alias("table_name"), "rid", "changed", "first_load_id", "load_id", "copies")
        for name in logs))
