"""Jobs that are called again with the same warehouse go on from what the earlier call left."""

from __future__ import annotations

import os

from tourwise import jobs
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_a_flat_replaces_the_previous_one(spark):
    path = new_run_folder(spark, "lasting")
    first = jobs.org_flat_job(spark, ROOT, warehouse=path).count()
    assert jobs.org_flat_job(spark, ROOT, warehouse=path).count() == first > 0
    assert Warehouse(spark, path).read("org_flat").count() == first


def test_a_second_load_starts_from_the_logged_watermark(spark):
    path = new_run_folder(spark, "lasting")
    assert jobs.advance_watermark(spark, ROOT, warehouse=path).count() == 1
    # Nothing newer has arrived, so the watermark stays where the first call put it.
    assert jobs.advance_watermark(spark, ROOT, warehouse=path).count() == 0


def test_an_extract_load_returns_its_own_rows(spark):
    path = new_run_folder(spark, "lasting")
    first = jobs.incremental_load_tours(spark, ROOT, warehouse=path).count()
    second = jobs.incremental_load_tours(spark, ROOT, warehouse=path).count()
    assert 0 < second <= first
    assert Warehouse(spark, path).appended_raw("tours").count() == first + second
