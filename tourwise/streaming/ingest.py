"""The operational tour extract cleansed as a stream and appended to the raw tours log.

Each micro-batch is a load of the log. A batch keeps the load number of its first attempt, and a load replaces an earlier
attempt at itself, so every extract row lands once however often the stream stops and starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tourwise import schemas
from tourwise.operators.cleanse import conform_to_schema
from tourwise.plans.loads import next_load_id
from tourwise.sources.sinks import Warehouse


def conformed_tours(extract: DataFrame) -> DataFrame:
    """Extract rows in the raw tours layout; rows whose ``changed`` does not parse are left out."""
    return conform_to_schema(extract, schemas.schema("tours")).where(F.col("changed").isNotNull())


def start_ingest_stream(spark: SparkSession, source_path: str, source_schema: StructType, warehouse: Warehouse, name: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream ``name`` from the files under ``source_path``. Its progress is kept in the warehouse, so a stream started
    again under that name goes on with the files that it hasn't finished."""
    stream = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.append_raw("tours", conformed_tours(batch), warehouse.load_of_batch(name, batch_id, next_load_id()))

    writer = stream.writeStream.option("checkpointLocation", warehouse.progress_path(name)).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
