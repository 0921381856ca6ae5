"""Reading the operational database over JDBC, and writing loads to a database.

One way out, :func:`append_load`, and three ways in, all lazy DataFrames that executors read in parallel:

* :func:`read_snapshot` — every row of a table (optionally a column subset), split into
  ``num_partitions`` key ranges so each executor opens its own connection and cursor.
* :func:`read_query` — the result of a query the source runs itself, e.g. a parent-child join
  whose result is loaded as a flat; Spark wraps it as a derived table.
* :func:`read_changes` — rows changed at or after a bound. The bound is a plain column filter,
  which Spark pushes into the source's ``WHERE`` clause.

The key range for splitting comes from a ``MIN``/``MAX`` the source computes in one row; rows
outside it (written after the bounds were read) still land in the first or last partition, so
nothing is lost. Connection details (``url``, ``user``, ``password``, ``driver``) are passed in by
the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tourwise.functions.temporal import repair_timestamp
from tourwise.sources.tables import normalise_timestamps

# Rows fetched per round trip by each executor's cursor.
DEFAULT_FETCH_SIZE = 10_000


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None, fetch_size: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               options: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """``(min, max)`` of a numeric key. The aggregate is pushed to the source, which answers
    with one row; the dialect quotes the column name."""
    row = (_reader(spark, url, options, DEFAULT_FETCH_SIZE)
           .option("dbtable", table).option("pushDownAggregate", "true").load()
           .agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first())
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"])


def read_snapshot(spark: SparkSession, url: str, table: str, key: str = "rid",
                  columns: Iterable[str] | None = None, num_partitions: int = 64,
                  fetch_size: int = DEFAULT_FETCH_SIZE,
                  options: Mapping[str, str] | None = None, time_columns: Iterable[str] = ()) -> DataFrame:
    """Every row of ``table``, read in ``num_partitions`` ranges of the numeric ``key``.

    ``columns`` keeps a fixed column list (the projected snapshot); Spark sends only those columns
    in the ``SELECT`` it issues. Zone-less timestamps become session timestamps as for Parquet.
    ``time_columns`` come out as timestamps whatever the source stores: text is repaired, and a date
    without a time is NULL.
    """
    lo, hi = key_bounds(spark, url, table, key, options)
    reader = _reader(spark, url, options, fetch_size).option("dbtable", table)
    if lo is not None and hi > lo and num_partitions > 1:
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(lo))
                  .option("upperBound", str(hi + 1)).option("numPartitions", str(num_partitions)))
    df = reader.load()
    if columns is not None:
        df = df.select(*[F.col(c) for c in columns])
    df = normalise_timestamps(df)
    repaired = {c: F.col(c) if isinstance(df.schema[c].dataType, TimestampType) else repair_timestamp(F.col(c), date_fallback=False)
                for c in time_columns}
    return df.withColumns(repaired) if repaired else df


def append_load(rows: DataFrame, url: str, table: str, load_id: int, options: Mapping[str, str] | None = None) -> int:
    """Append ``rows`` to ``table`` of a database as load ``load_id``, and return their number.

    Executors fill a staging table. The database then exchanges the load's rows for the staged ones in one transaction, so a
    load that is repeated after a stop leaves no row twice. Should the staging table hold more rows than were sent, because a
    task was repeated after it had already written, the load fails with ``table`` as it was. The first load creates ``table``.
    """
    spark, staging = rows.sparkSession, f"{table}_load_{load_id}"
    sent = Observation()
    numbered = rows.withColumn("load_id", F.lit(load_id).cast("bigint"))
    numbered.limit(0).write.jdbc(url, table, mode="append", properties=dict(options or {}))
    numbered.observe(sent, F.count(F.lit(1)).alias("rows")).write.jdbc(url, staging, mode="overwrite", properties=dict(options or {}))

    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = ", ".join(quote(c) for c in numbered.columns)
    properties = spark._jvm.java.util.Properties()
    for key, value in (options or {}).items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(f"DELETE FROM {table} WHERE {quote('load_id')} = {load_id}")
        stored = statement.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        if stored != sent.get["rows"]:
            raise RuntimeError(f"{staging} holds {stored} rows, but {sent.get['rows']} were sent; load again")
        statement.executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
        return stored
    finally:
        connection.rollback()
        connection.close()


def read_query(spark: SparkSession, url: str, sql: str, key: str | None = None,
               bounds: tuple[int, int] | None = None, num_partitions: int = 64,
               fetch_size: int = DEFAULT_FETCH_SIZE,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` run by the source, optionally split on a numeric output column."""
    reader = _reader(spark, url, options, fetch_size).option("dbtable", f"({sql}) q")
    if key is not None and bounds is not None and num_partitions > 1 and bounds[1] > bounds[0]:
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1] + 1)).option("numPartitions", str(num_partitions)))
    return normalise_timestamps(reader.load())


def read_changes(spark: SparkSession, url: str, table: str, since: dt.datetime,
                 changed_column: str = "changed", key: str = "rid", num_partitions: int = 64,
                 fetch_size: int = DEFAULT_FETCH_SIZE,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Rows whose ``changed_column`` is at or after ``since``; NULL change times are never read.

    The comparison is pushed into the source query, so only changed rows cross the network.
    """
    df = read_snapshot(spark, url, table, key=key, num_partitions=num_partitions,
                       fetch_size=fetch_size, options=options)
    return df.where(F.col(changed_column) >= F.lit(since))
