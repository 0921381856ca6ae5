"""Reading the source tables.

Every table is ``<root>/<name>.parquet`` (a file or a folder of parts). Stored timestamps carry no
zone; they are read as wall-clock UTC and turned into session timestamps so that epoch arithmetic
and zone conversion work on them. Columns the layout declares but the files lack come back as
typed NULLs, so an older file layout still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType



def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table, zone-less timestamps cast to session (UTC) timestamps."""
    return normalise_timestamps(spark.read.parquet(table_path(root, name)))


def normalise_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``TIMESTAMP_NTZ`` columns to ``TIMESTAMP``; with a UTC session the value is kept."""
    zoneless = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not zoneless:
        return df
    return df.withColumns({name: F.col(f"`{name}`").cast(TimestampType()) for name in zoneless})


class Tables:
    """Lazy, cached access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
