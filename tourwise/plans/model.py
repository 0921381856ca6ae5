"""The registry as a set of lazily built relations over one set of source tables.

``Registry`` reads the raw change logs and the geography snapshots, and derives (once per
instance, as lazy DataFrames) the current state of each log and the three flats. Jobs take the
relations they need from it, so a mart that only needs tours never joins anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tourwise import schemas
from tourwise.operators.current_state import current_state
from tourwise.sources.tables import Tables

# Geography tables are a fixed-size registry (a few thousand rows). They carry no broadcast hint:
# Spark broadcasts them by its own size check (file sizes at planning, then the measured shuffle
# size under adaptive execution, against ``spark.sql.autoBroadcastJoinThreshold`` and
# ``spark.sql.adaptive.autoBroadcastJoinThreshold``), and joins them by sort-merge beyond it. The
# check costs no extra Spark job per table.


class Registry:
    """Source tables and the relations derived from them."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> Registry:
        tables = Tables(spark, root)
        return cls(spark, tables.__getitem__)

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return self._once(f"table:{name}", lambda: self._read(name))

    def state(self, name: str) -> DataFrame:
        """Current state of a change log, ``load_id`` kept."""
        if name not in schemas.CHANGE_LOGS:
            return self.table(name)
        return self._once(f"state:{name}", lambda: current_state(self.table(name)))

    def dim(self, name: str) -> DataFrame:
        """A geography table; Spark's size check decides whether it is broadcast."""
        return self.table(name)

    # Flats and shared relations are attached by tourwise.plans.flats.
    def memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._once(name, build)

    def provide(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a table already written) for the relation ``name``:
        ``table:<t>``, ``state:<t>``, or a flat or shared relation name."""
        self._memo[name] = df
