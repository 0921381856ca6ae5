"""Every relational job equals its reference SQL (run in DuckDB) on the sf0.01 tables:
same columns in the same order and the same bag of rows, repeats included."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_bag, bag, spark_bag
from tourwise import jobs
from tourwise.plans.reference_sql import REFERENCE_SQL

JOB_OF = {
    "org_flat": jobs.org_flat_job,
    "ledger_flat": jobs.ledger_flat_job,
    "tour_flat": jobs.tour_flat_job,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(name, spark, sf001, duck001):
    job = JOB_OF.get(name) or getattr(jobs, name)
    df = job(spark, sf001)
    rel = duck001.sql(REFERENCE_SQL[name])
    assert df.columns == rel.columns
    assert_same_bag(spark_bag(df), bag(rel.fetchall()))
