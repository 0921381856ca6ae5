"""Tables whose rows are repeated while they are written, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from tests.helpers import assert_same_bag, spark_bag
from tests.test_relational import D, rows_for
from tourwise.plans import flats, marts
from tourwise.plans.model import Registry
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse


def test_stored_agent_tours_are_the_rows_of_the_query_in_order(spark):
    """Blank numbers match in their thousands; more rows than one step holds, and keys and dates that are missing."""
    tours = rows_for(spark, "tours", [{"rid": n, "qid": n or None, "touragent_bin": ("", "B", "C", None)[n % 4],
                                       "created": D(2024, 1, 1 + n % 9) if n % 5 else None} for n in range(40)])
    orgs = rows_for(spark, "orgs", [{"rid": n, "bin": "" if n < 12 else "B"} for n in range(15)])
    profiles = rows_for(spark, "org_profiles", [{"rid": n, "bindrid": n, "tourfirmname": f"Firm {n % 5}"} for n in range(13)])
    reg = Registry(spark, {}.__getitem__)
    reg.provide("tour_flat", flats.tour_flat_of(tours, rows_for(spark, "tour_legs", [])))
    reg.provide("org_flat", flats.org_flat_of(orgs, profiles))
    expected = marts.agent_tours(reg)
    for many in (3, 100):
        warehouse = Warehouse(spark, new_run_folder(spark, "test-repeated"))
        version, rows = marts.write_agent_tours(warehouse, "agent_tours", reg, many)
        stored = spark.read.parquet(warehouse.table_path("agent_tours", version))
        assert stored.dtypes == expected.dtypes and rows == stored.count() == 10 * 12 + 10 * 3 + 20
        assert_same_bag(spark_bag(stored), spark_bag(expected))
        files = sorted(stored.inputFiles())
        assert all("part-" in f for f in files)
        qids = [r["qid"] for f in files for r in spark.read.parquet(f).collect()]
        assert qids == sorted(qids, key=lambda q: -(q or 0))


def test_stored_presence_has_the_rows_of_the_query(spark, sf001):
    reg = Registry.from_root(spark, sf001)
    expected = marts.daily_presence(reg)
    warehouse = Warehouse(spark, new_run_folder(spark, "test-presence"))
    version, rows = marts.write_daily_presence(warehouse, "presence", reg)
    stored = spark.read.parquet(warehouse.table_path("presence", version))
    assert stored.dtypes == expected.dtypes and rows == stored.count() == expected.count()
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
