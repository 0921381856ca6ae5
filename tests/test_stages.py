"""Stored tables that are updated in parts: what a merge rewrites, and what readers see."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same_bag, spark_bag
from tourwise import schemas
from tourwise.operators.current_state import current_state
from tourwise.plans import refresh
from tourwise.session import new_run_folder
from tourwise.sources.sinks import FOLDER_SEPARATOR, Warehouse
from tourwise.sources.tables import read_table

LOG = "rid BIGINT, changed TIMESTAMP, load_id BIGINT"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_folder(spark, "test"))


def versions(spark, rids, day, load_id):
    return spark.createDataFrame([(k, dt.datetime(2024, 1, day), load_id) for k in rids], LOG)


def test_superseded_versions_are_listed_for_the_owner(spark, warehouse):
    for n in (3, 4, 5):
        Warehouse(spark, warehouse.root).overwrite("mart", spark.range(n))
    (old,) = warehouse.superseded().collect()
    assert old["name"] == "mart" and spark.read.parquet(old["folder"]).count() == 3


def test_sql_reads_the_live_version_by_name(spark, tmp_path):
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path}'")
    warehouse = Warehouse(spark, new_run_folder(spark, "test"), database="dashboards")
    count = lambda: spark.sql("SELECT count(*) FROM dashboards.mart").first()[0]
    warehouse.guarded_publish("mart", spark.range(8))
    assert count() == 8
    assert not warehouse.guarded_publish("mart", spark.range(3)).published and count() == 8
    assert warehouse.guarded_publish("mart", spark.range(4)).published and count() == 4


def test_a_second_cycle_reads_new_loads_only(spark, sf0001):
    path = new_run_folder(spark, "test")
    logs = {name: read_table(spark, sf0001, name) for name in schemas.CHANGE_LOGS}
    refresh.create_stages(Warehouse(spark, path), logs)
    # A tour that changes after everything stored so far, and a late version of another.
    tours = schemas.columns("tours")
    first, second = logs["tours"].where("rid IN (1, 2)").dropDuplicates(["rid"]).orderBy("rid").collect()
    rows = [{**first.asDict(), "changed": dt.datetime(2040, 1, 1), "qid": 77}, {**second.asDict(), "changed": dt.datetime(2001, 1, 1)}]
    new = spark.createDataFrame([tuple(r[c] for c in tours) for r in rows], schemas.schema("tours"))
    warehouse = Warehouse(spark, path)
    warehouse.append_raw("tours", new, 10**9)
    files = warehouse.loads_since("tours", -1).inputFiles()
    assert files and all("load_id=1000000000" in f for f in files)
    counts = dict(refresh.merge_new_loads(warehouse))
    full = current_state(warehouse.raw("tours", logs["tours"]))
    assert counts["tours"] == full.count()
    assert_same_bag(spark_bag(warehouse.read("stage_tours").select(*full.columns)), spark_bag(full))
    live = warehouse.live_path("stage_tours")
    refresh.merge_new_loads(warehouse)
    assert warehouse.live_path("stage_tours") == live and FOLDER_SEPARATOR not in live
