"""Refresh cycles: the full reload and the guarded incremental cycle, end to end on the small tables.

Every published table is compared with the same relation built straight from the sources, so the
write-then-read-back path (versions, one publish per group, reads of the stored copy) cannot change
a result.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, spark_bag
from tourwise import schemas
from tourwise.plans import flats, refresh
from tourwise.plans.model import Registry
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse
from tourwise.sources.tables import read_table


@pytest.fixture(scope="module")
def reloaded(spark, sf0001):
    warehouse = Warehouse(spark, new_run_folder(spark, "test-refresh"))
    report = refresh.full_reload(spark, warehouse, Registry.from_root(spark, sf0001))
    return warehouse, report


def test_full_reload_publishes_every_target_once(spark, reloaded):
    warehouse, report = reloaded
    names = {r["name"] for r in report.collect()}
    assert set(schemas.CHANGE_LOGS) | set(schemas.GEOGRAPHY) <= names
    assert set(refresh.mart_builders()) <= names
    live = warehouse.live_versions().collect()
    expected = ({f"snapshot_{n}" for n in (*schemas.CHANGE_LOGS, *schemas.GEOGRAPHY)}
                | {"org_flat", "ledger_flat", "tour_flat", "booked_tours"} | set(refresh.mart_builders()))
    assert {r["name"] for r in live} == expected
    # A fresh reader of the same warehouse (no memory of the writes) sees the same live versions.
    other = Warehouse(spark, warehouse.root)
    for r in live:
        assert other.live(r["name"]) == warehouse.live(r["name"])


def test_snapshots_are_current_state(spark, reloaded, sf0001):
    warehouse, _ = reloaded
    source = Registry.from_root(spark, sf0001)
    for name in ("tours", "ledger", "countries"):
        stored = warehouse.read(f"snapshot_{name}")
        assert_same_bag(spark_bag(stored), spark_bag(source.state(name).select(*stored.columns)))


@pytest.mark.parametrize("mart", ["t_so_dashboard_1", "t_so_dashboard_3", "t_so_dashboard_5",
                                  "t_so_dashboard_7", "t_so_dashboard_11", "t_so_dashboard_12"])
def test_published_marts_equal_direct_build(spark, reloaded, sf0001, mart):
    warehouse, _ = reloaded
    build, _ = refresh.mart_builders()[mart]
    direct = build(Registry.from_root(spark, sf0001))
    stored = warehouse.read(mart)
    assert stored.columns == direct.columns
    assert_same_bag(spark_bag(stored), spark_bag(direct))


def test_shared_names_point_at_one_version(reloaded):
    warehouse, _ = reloaded
    path = warehouse.live_path("t_so_dashboard_6")
    assert warehouse.live_path("t_so_dashboard_13") == path == warehouse.live_path("t_so_dashboard_14")


def test_flat_group_is_read_back_from_storage(spark, sf0001):
    warehouse = Warehouse(spark, new_run_folder(spark, "test-refresh"))
    reg = Registry.from_root(spark, sf0001)
    refresh.materialise_shared(warehouse, reg)
    stored = reg.memo("booked_tours", lambda: None)
    assert "Window" not in stored._jdf.queryExecution().optimizedPlan().toString()
    files = stored.inputFiles()
    assert files and all("/tables/booked_tours/" in f for f in files)
    direct = flats.booked_tours(Registry.from_root(spark, sf0001))
    assert_same_bag(spark_bag(warehouse.read("booked_tours")), spark_bag(direct))


def test_guard_keeps_live_mart_when_candidate_shrinks(spark, sf0001):
    warehouse = Warehouse(spark, new_run_folder(spark, "test-refresh"))
    reg = Registry.from_root(spark, sf0001)
    results = {r.name: r for r in refresh.publish_marts(spark, warehouse, reg, guarded=True)}
    assert all(r.published for r in results.values() if r.candidate_rows > 0)
    before = warehouse.live_path("t_so_dashboard_5")
    # Pretend the live daily presence mart were four times larger than the new candidate.
    rows = results["t_so_dashboard_5"].candidate_rows
    again = {r.name: r for r in refresh.publish_marts(
        spark, warehouse, reg, guarded=True, live_rows={"t_so_dashboard_5": 4 * rows})}
    assert not again["t_so_dashboard_5"].published and again["t_so_dashboard_5"].reason == "shrunk"
    assert warehouse.live_path("t_so_dashboard_5") == before
    assert again["t_so_dashboard_3"].published
    assert warehouse.live("t_so_dashboard_3")[0] == again["t_so_dashboard_3"].version
    assert again["t_so_dashboard_3"].version != results["t_so_dashboard_3"].version
    assert Warehouse(spark, warehouse.root).live_path("t_so_dashboard_5") == before


def test_incremental_cycle_reports_each_step(spark, sf0001):
    warehouse = Warehouse(spark, new_run_folder(spark, "test-refresh"))
    logs = {name: read_table(spark, sf0001, name) for name in schemas.CHANGE_LOGS}
    sources = {name: df.select(*schemas.columns(name)) for name, df in logs.items()}
    geography = {name: read_table(spark, sf0001, name) for name in schemas.GEOGRAPHY}
    report = refresh.incremental_cycle(spark, warehouse, sources, logs, geography,
                                       read_table(spark, sf0001, "load_marks"))
    steps = report.groupBy("step").count().collect()
    assert {r["step"]: r["count"] for r in steps} == {
        "load": len(schemas.CHANGE_LOGS), "stage": len(schemas.CHANGE_LOGS), "mart": len(refresh.mart_builders())}
    staged = warehouse.read("stage_tours")
    assert staged.groupBy("rid").count().where(F.col("count") > 1).count() == 0


def test_stages_of_all_logs_go_live_together(spark, sf0001):
    reg = Registry.from_root(spark, sf0001)
    warehouse = Warehouse(spark, new_run_folder(spark, "test-stages"))
    refresh.create_stages(warehouse, {name: reg.table(name) for name in schemas.CHANGE_LOGS})
    published = spark.read.parquet(warehouse.publish_log_path)
    assert published.count() == len(schemas.CHANGE_LOGS) and published.select("published_at").distinct().count() == 1
    assert all(warehouse.read(refresh.stage_of(name)).count() == reg.state(name).count() for name in schemas.CHANGE_LOGS)
