"""Streams that stop and start again, and strict loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import assert_same_bag, spark_bag
from tourwise import jobs, schemas
from tourwise.operators.current_state import current_state
from tourwise.plans.settlements import BALANCES, update_balances
from tourwise.session import new_run_folder
from tourwise.sources.sinks import Warehouse
from tourwise.sources.tables import read_table, table_path
from tourwise.streaming.ingest import conformed_tours, start_ingest_stream


def test_ingest_goes_on_after_a_stop(spark, sf0001, monkeypatch):
    """The first run fails in its second batch, after the rows were written and before the stream knows."""
    extract = read_table(spark, sf0001, "tour_extract")
    landing, path = new_run_folder(spark, "test"), new_run_folder(spark, "test")
    extract.repartition(3).write.parquet(landing)
    append = Warehouse.append_raw

    def stops(self, log, rows, load_id):
        append(self, log, rows, load_id)
        stops.batches += 1
        if stops.batches == 2:
            raise RuntimeError("stopped")

    stops.batches = 0
    monkeypatch.setattr(Warehouse, "append_raw", stops)
    with pytest.raises(Exception, match="stopped"):
        start_ingest_stream(spark, landing, extract.schema, Warehouse(spark, path), "extract").awaitTermination()
    start_ingest_stream(spark, landing, extract.schema, Warehouse(spark, path), "extract").awaitTermination()
    stored = Warehouse(spark, path).appended_raw("tours")
    assert stored.select("load_id").distinct().count() == 3 and stops.batches == 4
    assert_same_bag(spark_bag(stored.drop("load_id").select(*schemas.columns("tours"))), spark_bag(conformed_tours(extract)))


def test_jobs_called_again_take_in_nothing_twice(spark, sf0001):
    path = new_run_folder(spark, "test")
    first = spark_bag(jobs.streaming_ingest_tours(spark, sf0001, warehouse=path))
    assert first and spark_bag(jobs.streaming_ingest_tours(spark, sf0001, warehouse=path)) == first


def test_streamed_state_equals_current_state(spark, sf0001):
    path = new_run_folder(spark, "test")
    want = spark_bag(current_state(read_table(spark, sf0001, "tours")))
    assert_same_bag(spark_bag(jobs.streaming_tour_state(spark, sf0001, warehouse=path)), want)
    assert_same_bag(spark_bag(jobs.streaming_tour_state(spark, sf0001, warehouse=path)), want)


EXTRACT = "rid BIGINT, changed STRING, date_start STRING"


LEDGER = "rid BIGINT, bindrid BIGINT, money DECIMAL(18,2), enabled INT, changed TIMESTAMP, load_id BIGINT"


def test_balances_undo_what_an_entry_was(spark):
    """An entry is corrected, moved, cancelled, comes late and comes again; one is on no account."""
    warehouse = Warehouse(spark, new_run_folder(spark, "test"))
    steps = [
        ([(1, 10, 5, 1, 1, 1), (2, 10, 7, 1, 1, 1), (3, None, 9, 1, 1, 1)], {10: (12, 2)}),
        ([(1, 10, 6, 1, 2, 2)], {10: (13, 2)}),
        ([(1, 20, 6, 1, 3, 3), (1, 20, 6, 1, 3, 3)], {10: (7, 1), 20: (6, 1)}),
        ([(1, 30, 99, 1, 2, 4)], {10: (7, 1), 20: (6, 1), 30: (0, 0)}),
        ([(2, 10, 7, 0, 5, 5), (3, 30, None, 1, 5, 5)], {10: (0, 0), 20: (6, 1), 30: (0, 1)}),
    ]
    for rows, want in steps:
        batch = spark.createDataFrame([(r, b, None if m is None else Decimal(m), e, dt.datetime(2024, 1, day), load) for r, b, m, e, day, load in rows], LEDGER)
        for _ in range(2):
            update_balances(warehouse, batch)
            assert {r["account_id"]: (r["balance"], r["entries"]) for r in warehouse.read(BALANCES).collect()} == want


@pytest.mark.parametrize("job,table,stream", [
    (jobs.streaming_tour_state, "tours", "tour_state"), (jobs.streaming_account_balances, "ledger", BALANCES),
    (jobs.streaming_ingest_tours, "tour_extract", "tour_extract")])
def test_many_files_are_few_batches(spark, sf0001, job, table, stream):
    root, path = new_run_folder(spark, "test"), new_run_folder(spark, "test")
    spark.read.parquet(table_path(sf0001, table)).repartition(24).write.parquet(table_path(root, table))
    assert job(spark, root, warehouse=path).count() > 0
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{Warehouse(spark, path).progress_path(stream)}/commits")
    done = [status.getPath().getName() for status in files.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(files)]
    assert 1 < sum(name.isdigit() for name in done) <= 8
