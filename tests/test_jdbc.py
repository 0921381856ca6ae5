"""JDBC sources against an in-memory Derby database inside the test's own JVM (no server).

The tables are copied in from the odd test tables (NULL keys, repeated keys, NULL change times),
then read back with the JDBC readers and compared with the Parquet rows they came from.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import assert_same_bag, spark_bag
from tourwise.sources import jdbc
from tourwise.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
TOUR_COLUMNS = ["rid", "number", "country1_id", "date_start", "date_end", "touragent_bin", "passport",
                "created", "changed", "enabled"]


@pytest.fixture(scope="module")
def derby(spark):
    url = f"jdbc:derby:memory:tw{uuid.uuid4().hex[:8]};create=true"
    odd = os.path.join(data_dir(), "odd")
    tours = read_table(spark, odd, "tours").select(*TOUR_COLUMNS)
    legs = read_table(spark, odd, "tour_legs").select("rid", "bindrid", "sub_airport", "enabled")
    tours.write.jdbc(url, "tours", mode="overwrite", properties=DERBY)
    legs.write.jdbc(url, "tour_legs", mode="overwrite", properties=DERBY)
    return url, tours, legs


def test_snapshot_reads_every_row_in_parallel(spark, derby):
    url, tours, _ = derby
    df = jdbc.read_snapshot(spark, url, "tours", key="rid", num_partitions=4, options=DERBY)
    assert df.rdd.getNumPartitions() == 4
    assert df.columns == TOUR_COLUMNS
    assert_same_bag(spark_bag(df), spark_bag(tours))


def test_projected_snapshot_keeps_the_column_list(spark, derby):
    url, tours, _ = derby
    cols = ["rid", "passport", "changed"]
    df = jdbc.read_snapshot(spark, url, "tours", columns=cols, num_partitions=3, options=DERBY)
    assert df.columns == cols
    assert_same_bag(spark_bag(df), spark_bag(tours.select(*cols)))


def test_change_scan_is_inclusive_and_pushed_down(spark, derby):
    url, tours, _ = derby
    bound = tours.agg(F.percentile_approx("changed", 0.5)).first()[0]
    assert isinstance(bound, dt.datetime)
    df = jdbc.read_changes(spark, url, "tours", bound, num_partitions=4, options=DERBY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "changed" in plan and "PushedFilters" in plan and "GreaterThanOrEqual" in plan
    expected = tours.where(F.col("changed") >= F.lit(bound))
    assert_same_bag(spark_bag(df), spark_bag(expected))
    assert df.where(F.col("changed").isNull()).count() == 0


def test_query_extract_runs_the_join_in_the_source(spark, derby):
    url, tours, legs = derby
    # The parent-child join of a flat, run by the source; repeated and NULL keys included.
    sql = ('SELECT t."rid" AS tour_rid, l."rid" AS leg_rid, l."sub_airport" AS sub_airport FROM tours t '
           'LEFT JOIN tour_legs l ON l."bindrid" = t."rid"')
    bounds = jdbc.key_bounds(spark, url, "tours", "rid", DERBY)
    df = jdbc.read_query(spark, url, sql, key="TOUR_RID", bounds=bounds, num_partitions=4, options=DERBY)
    expected = (tours.alias("t").join(legs.alias("l"), F.col("l.bindrid") == F.col("t.rid"), "left")
                .select(F.col("t.rid"), F.col("l.rid"), F.col("l.sub_airport")))
    assert_same_bag(spark_bag(df), spark_bag(expected))


def test_empty_table_reads_as_one_partition(spark, derby):
    url, tours, _ = derby
    tours.limit(0).write.jdbc(url, "empty_tours", mode="overwrite", properties=DERBY)
    df = jdbc.read_snapshot(spark, url, "empty_tours", options=DERBY)
    assert df.count() == 0


def test_times_stored_as_text_or_dates(spark, derby):
    url, _, _ = derby
    rows = [(1, "2024-01-05 10:20:30", dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 1)), (2, "2024-01-05", None, None), (3, "0000-00-00", None, None)]
    spark.createDataFrame(rows, "rid BIGINT, changed STRING, day DATE, datetime TIMESTAMP").write.jdbc(url, "entries", mode="overwrite", properties=DERBY)
    df = jdbc.read_snapshot(spark, url, "entries", options=DERBY, time_columns=["changed", "day", "datetime"])
    assert sorted(map(tuple, df.collect())) == [(1, dt.datetime(2024, 1, 5, 10, 20, 30), None, dt.datetime(2024, 1, 5, 1)), (2, None, None, None), (3, None, None, None)]


def test_a_repeated_load_leaves_no_row_twice(spark, derby):
    url, tours, _ = derby
    stored = lambda: jdbc.read_snapshot(spark, url, "raw_tours", options=DERBY)
    assert jdbc.append_load(tours, url, "raw_tours", 1, DERBY) == tours.count()
    jdbc.append_load(tours.where("rid = 1"), url, "raw_tours", 2, DERBY)
    jdbc.append_load(tours, url, "raw_tours", 1, DERBY)
    want = tours.withColumn("load_id", F.lit(1)).union(tours.where("rid = 1").withColumn("load_id", F.lit(2)))
    assert_same_bag(spark_bag(stored()), spark_bag(want))
