"""Audits on small hand-built logs, and refresh cycles replayed on successive days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, bag, duck_for_odd, spark_bag
from tourwise import jobs
from tourwise.plans.reference_sql import REFERENCE_SQL
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse

EXTRACT = "rid long, changed string, user string, enabled int, number string, qid long, tid long, date_start string, date_end string, created string, touragent_bin string"


# Of different ledger rows that tie as the newest either may count, so audits of the ledger aren't compared here.
@pytest.mark.parametrize("name", ["tour_history", "org_identity_groups", "leg_sequence_gaps", "load_lag_profile"])
def test_audits_of_odd_tables_match_reference_sql(name, spark):
    root, con = duck_for_odd()
    found, expected = getattr(jobs, name)(spark, root), con.sql(REFERENCE_SQL[name])
    assert found.columns == expected.columns
    if name == "tour_history":  # rows that tie on all of a version's keys may differ in other columns
        keys = ["rid", "changed", "valid_to", "is_current", "load_id"]
        found, expected = found.select(*keys), expected.select(*keys)
    assert_same_bag(spark_bag(found), bag(expected.fetchall()))


def test_replay_publishes_each_day_and_keeps_two_versions(spark, sf0001):
    path = new_run_folder(spark, "replay")
    days = (dt.date(2023, 12, 1), dt.date(2024, 10, 15), dt.date(2024, 11, 15), dt.date(2024, 12, 31))
    report = {(r["as_of_date"], r["mart"]): r for r in jobs.refresh_replay(spark, sf0001, warehouse=path, report_days=days).collect()}
    assert len(report) == 14 * len(days)
    first, _, third, last = ([report[day, f"t_so_dashboard_{k}"] for k in range(1, 15)] for day in days)
    # No load had started by the first day.
    assert {(r["candidate_rows"], r["reason"], r["version"]) for r in first} == {(0, "empty", "removed")}
    assert {r["version"] for r in last} == {"live"} and {r["version"] for r in third} == {"previous"}
    store = Warehouse(spark, path)
    expected = jobs.departures(spark, sf0001).count()
    assert store.raw("tours").where(F.col("load_id").isNull()).count() == 0
    assert store.read("t_so_dashboard_3").count() == report[days[-1], "t_so_dashboard_3"]["candidate_rows"] <= expected
    folders = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/tables/t_so_dashboard_3").select(F.regexp_extract("path", "v=([^/]+)", 1)).distinct()
    assert folders.count() == 2
