"""Incremental loads, watermarks and the publish guard."""

from __future__ import annotations

import datetime as dt

import pytest
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse, guard_decision

T = dt.datetime


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_folder(spark, "test"))


def marks(spark, *entries):
    return spark.createDataFrame(list(entries), "table_name STRING, last_changed TIMESTAMP, updated_at TIMESTAMP")


def source(spark, *changed):
    return spark.createDataFrame([(i, c) for i, c in enumerate(changed)], "rid BIGINT, changed TIMESTAMP")


@pytest.mark.parametrize("live,candidate,ok", [(0, 0, False), (100, 0, False), (0, 1, True), (100, 49, False),
                                               (100, 50, True), (101, 50, False)])
def test_guard(live, candidate, ok):
    assert guard_decision(live, candidate)[0] is ok


def test_rejected_publish_keeps_live_version(spark, warehouse):
    big = spark.range(100).withColumnRenamed("id", "x")
    warehouse.overwrite("m", big)
    result = warehouse.guarded_publish("m", spark.range(49).withColumnRenamed("id", "x"))
    assert not result.published and result.reason == "shrunk"
    assert warehouse.read("m").count() == 100
    assert warehouse.guarded_publish("m", spark.range(50).withColumnRenamed("id", "x")).published
    assert warehouse.read("m").count() == 50
