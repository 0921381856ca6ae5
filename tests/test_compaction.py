"""Compacted logs: nothing but copies is lost, and a scan for recent changes skips the rest."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, bag, spark_bag
from tourwise import schemas
from tourwise.plans.compaction import compact_logs, compacted, without_copies
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse
from tourwise.sources.tables import read_table


@pytest.fixture(scope="module")
def compact(spark, sf001):
    logs = {name: read_table(spark, sf001, name) for name in schemas.CHANGE_LOGS}
    warehouse = Warehouse(spark, new_run_folder(spark, "test"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    kept = compact_logs(warehouse, logs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return logs, warehouse, kept


def test_kept_rows_match_sql(compact, duck001):
    logs, _, kept = compact
    for name in schemas.CHANGE_LOGS:
        columns = ", ".join(f'"{c}"' for c in logs[name].columns if c != "load_id")
        want = duck001.sql(f"SELECT '{name}', rid, changed, min(load_id), max(load_id), count(*) FROM {name} GROUP BY {columns}").fetchall()
        got = kept.where(F.col("table_name") == name)
        assert_same_bag(spark_bag(got), bag(want))


def test_compacting_again_removes_nothing(compact):
    _, warehouse, _ = compact
    once = warehouse.read(compacted("tours"))
    assert_same_bag(spark_bag(without_copies(once).select(*once.columns)), spark_bag(once))


def test_change_scan_skips_older_files(compact):
    _, warehouse, _ = compact
    path = warehouse.live_path(compacted("ledger"))
    column = warehouse.read(compacted("ledger")).columns.index("changed")
    groups = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups += [meta.row_group(k).column(column).statistics for k in range(meta.num_row_groups)]
    ranges = sorted((s.min, s.max) for s in groups)
    assert len(ranges) > 4
    # Ranges follow one another, so a scan from any time on reads no group that ends before it.
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
