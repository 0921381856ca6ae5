"""Sinks: the warehouse folder the jobs write to.

Layout under the warehouse root (shared storage every executor reaches):

* ``raw/<log>/load_id=<n>/``      appended change rows, one partition per load. Writing a load
  overwrites only its own partition, so a replayed load replaces itself instead of doubling.
* ``tables/<name>/v=<version>/``  versions of flats, marts and snapshots. A version is written
  completely before anything points at it.
* ``_publish_log/``               append-only ``(name, version, rows, published_at)``. The live
  version of a table is its newest entry, so publishing is one small atomic file commit:
  readers see the old version or the new one, never a partial table, and the previous version
  stays readable until the next run.
* ``_load_marks/``                watermark entries appended by the loads.
* ``_stream_loads/``              the load number that each batch of an ingest stream was given.
* ``_merged_loads/``              up to which load each stage table holds its log.

A version may consist of several folders, of which earlier versions share some: see ``stages``.

One writer per warehouse is assumed, as for the source system.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tourwise.session import new_run_folder
from tourwise.sources.tables import normalise_timestamps

PUBLISH_LOG_DDL = "name STRING, version STRING, path STRING, rows BIGINT, published_at TIMESTAMP"
#: Stands between the folders of a version that has several.
FOLDER_SEPARATOR = "\n"
LOAD_MARKS_DDL = "table_name STRING, last_changed TIMESTAMP, updated_at TIMESTAMP"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the session's shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a read of the files, not the work that led to them.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class PublishResult:
    name: str
    live_rows: int
    candidate_rows: int
    published: bool
    reason: str
    version: str


def guard_decision(live_rows: int, candidate_rows: int) -> tuple[bool, str]:
    """Publish unless the candidate is empty, or under half of a non-empty live table
    (exactly half passes)."""
    if candidate_rows == 0:
        return False, "empty"
    if live_rows > 0 and candidate_rows * 2 < live_rows:
        return False, "shrunk"
    return True, "ok"


class Warehouse:
    """Raw logs, versioned tables and the publish and watermark logs under one root."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        """With ``database``, every published table is also a view of that name there, for readers that use SQL."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        # What this instance wrote and published. With one writer per warehouse these are the
        # newest entries, so they answer "where is the live version" without a job over the log.
        self._schemas: dict[str, StructType] = {}
        self._published: dict[str, tuple[str, str, int]] = {}
        # Folders of versions that this instance wrote and not yet removed, and those it published, in order.
        self._stored: set[str] = set()
        self._history: dict[str, list[tuple[str, str]]] = {}

    # -------------------------------------------------------------- paths
    def raw_path(self, log: str) -> str:
        return f"{self.root}/raw/{log}"

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/tables/{name}/v={version}"

    @property
    def publish_log_path(self) -> str:
        return f"{self.root}/_publish_log"

    @property
    def load_marks_path(self) -> str:
        return f"{self.root}/_load_marks"

    def progress_path(self, stream: str) -> str:
        """Where a stream into this warehouse keeps its checkpoint."""
        return f"{self.root}/_streams/{stream}"

    def _try_read(self, path: str) -> DataFrame | None:
        """The Parquet data at ``path``, or None when nothing was written there yet."""
        try:
            return normalise_timestamps(self.spark.read.parquet(path))
        except AnalysisException as err:
            # Nothing written yet, or only an empty load (a folder without data files).
            if any(marker in str(err) for marker in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return None
            raise

    # -------------------------------------------------------------- raw change logs
    def append_raw(self, log: str, rows: DataFrame, load_id: int | None = None) -> Observation:
        """Write ``rows`` as load ``load_id`` of ``log`` (or under the rows' own ``load_id``
        column when None), replacing an earlier attempt of the same load. Rows are stored in order
        of ``changed``, so that scans for recent changes skip the rest of a large load by its
        statistics. Returns the observation holding ``rows`` and ``max_changed``."""
        obs = Observation(f"load_{log}_{uuid.uuid4().hex}")
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.max("changed").alias("max_changed"))
        if load_id is not None:
            observed = observed.withColumn("load_id", F.lit(load_id).cast("bigint"))
        (observed.sortWithinPartitions("load_id", "changed").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(self.raw_path(log)))
        return obs

    def append_batch(self, log: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch of ``rows``, which bring their ``load_id``, in a folder of its own, and return it as stored.

        A load may be spread over several batches; a replay of a batch replaces that batch only.
        """
        path = f"{self.raw_path(log)}_batches/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def load_of_batch(self, stream: str, batch_id: int, new_load: int) -> int:
        """The load number of a stream's batch: ``new_load``, or what an earlier attempt at the batch was given."""
        path = f"{self.root}/_stream_loads/{stream}"
        known = self._try_read(path)
        given = known and known.where(F.col("batch_id") == batch_id).agg(F.min("load_id")).first()[0]
        if given is None:
            self.spark.createDataFrame([(batch_id, new_load)], "batch_id BIGINT, load_id BIGINT").coalesce(1).write.mode("append").parquet(path)
        return new_load if given is None else given

    def loads_since(self, log: str, after: int) -> DataFrame | None:
        """Rows of the loads numbered above ``after``; the folders of older loads are not read."""
        loads = self._try_read(self.raw_path(log))
        return loads and loads.where(F.col("load_id") > after)

    def newest_load(self, log: str) -> int:
        """The greatest number of an appended load, from the names of the folders; -1 without any."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.raw_path(log))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return -1
        names = (status.getPath().getName() for status in files.listStatus(folder))
        return max((int(name.removeprefix("load_id=")) for name in names if name.startswith("load_id=")), default=-1)

    def note_merged(self, stage: str, load_id: int) -> None:
        """Log that all appended loads up to ``load_id`` are in ``stage``."""
        self.spark.createDataFrame([(stage, load_id)], "stage STRING, load_id BIGINT").coalesce(1).write.mode("append").parquet(f"{self.root}/_merged_loads")

    def merged_loads(self) -> dict[str, int]:
        """The newest load in each stage."""
        noted = self._try_read(f"{self.root}/_merged_loads")
        return {} if noted is None else {row[0]: row[1] for row in noted.groupBy("stage").agg(F.max("load_id")).collect()}

    def appended_raw(self, log: str) -> DataFrame | None:
        loads, batches = self._try_read(self.raw_path(log)), self._try_read(f"{self.raw_path(log)}_batches")
        if batches is None:
            return loads
        batches = batches.drop("batch")
        return batches if loads is None else loads.unionByName(batches.select(*loads.columns))

    def raw(self, log: str, base: DataFrame | None = None) -> DataFrame:
        """The raw log: ``base`` (rows stored before this warehouse) plus appended loads."""
        appended = self.appended_raw(log)
        if appended is None:
            if base is None:
                raise FileNotFoundError(f"no raw rows for {log!r}")
            return base
        if base is None:
            return appended
        return base.unionByName(appended.select(*base.columns))

    # -------------------------------------------------------------- watermark log
    def append_load_mark(self, table: str, last_changed: dt.datetime) -> None:
        entry = self.spark.createDataFrame([(table, last_changed)], "table_name STRING, last_changed TIMESTAMP") \
            .withColumn("updated_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.load_marks_path)

    def load_marks(self, base: DataFrame | None = None) -> DataFrame:
        parts = [base] if base is not None else []
        appended = self._try_read(self.load_marks_path)
        if appended is not None:
            parts.append(appended)
        if not parts:
            return self.spark.createDataFrame([], LOAD_MARKS_DDL)
        out = parts[0].select("table_name", "last_changed", "updated_at")
        for p in parts[1:]:
            out = out.unionByName(p.select("table_name", "last_changed", "updated_at"))
        return out

    # -------------------------------------------------------------- versioned tables
    @staticmethod
    def new_version() -> str:
        return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame, sort_by: list | None = None) -> tuple[str, int]:
        """Write a complete new version of ``name``; nothing reads it until it is published.
        ``sort_by`` stores the rows in that global order. Returns (version, rows)."""
        version = self.new_version()
        obs = Observation(f"write_{name}_{version}")
        # Counted after sorting, because a sort first samples its input, which would count those rows twice.
        out = (df.orderBy(*sort_by) if sort_by else df).observe(obs, F.count(F.lit(1)).alias("rows"))
        path = self.table_path(name, version)
        out.write.mode("errorifexists").parquet(path)
        self._schemas[path] = df.schema
        self._stored.add(path)
        return version, int(obs.get["rows"])

    def write_files(self, name: str, rows: DataFrame, schema: StructType,
                    write: Callable[[str, Iterator[pa.RecordBatch]], int]) -> tuple[str, int] | None:
        """Write a new version of ``name``, stored with ``schema``, from Parquet files that the tasks make themselves.

        ``write`` gets a path and the batches of one part of ``rows``, and returns how many rows it stored. The result is
        (version, rows), or None if nothing was stored or the warehouse isn't in a folder that tasks can open.
        """
        version = self.new_version()
        path = self.table_path(name, version)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        store = hadoop.Path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        place = store.makeQualified(hadoop.Path(path)).toUri()
        if place.getScheme() != "file":
            return None
        folder = place.getPath()

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            os.makedirs(folder, exist_ok=True)
            file = f"_part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.parquet"
            yield pa.RecordBatch.from_pydict({"file": [file], "rows": [write(f"{folder}/{file}", batches)]})

        self._stored.add(path)
        stored = [(file, n) for file, n in rows.mapInArrow(of, "file STRING, rows BIGINT").collect() if n]
        if not stored:
            return None
        # Readers skip names with an underscore: unfinished files, and those of tasks that ran again.
        for file, _ in stored:
            if not store.rename(hadoop.Path(path, file), hadoop.Path(path, file[1:])):
                raise OSError(f"{path}/{file} can't be renamed")
        self._schemas[path] = schema
        return version, sum(n for _, n in stored)

    def read_version(self, name: str, version: str) -> DataFrame:
        """A version this instance wrote, read back with the schema it was written with."""
        return self._read_path(self.table_path(name, version))

    def _read_path(self, path: str) -> DataFrame:
        return self.read_folders(path.split(FOLDER_SEPARATOR), self._schemas.get(path))

    def read_folders(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return normalise_timestamps(reader.parquet(*folders))

    def write_parts(self, name: str, df: DataFrame, columns: list[str]) -> tuple[str, list[str]]:
        """Write ``df`` as a new version in one folder for each value of ``columns``. Returns (version, folders)."""
        version = self.new_version()
        path = self.table_path(name, version)
        df.write.mode("errorifexists").partitionBy(*columns).parquet(path)
        stored = self._try_read(path)
        files = [] if stored is None else stored.inputFiles()
        below = {file.split(f"/v={version}/")[1].rsplit("/", 1)[0] for file in files}
        folders = sorted(f"{path}/{folder}" for folder in below)
        self._stored.update(folders)
        return version, folders

    def publish(self, name: str, version: str, rows: int, path: str | None = None) -> None:
        """Make ``version`` (stored at ``path``, by default the name's own folder) live."""
        self.publish_many([(name, version, rows, path)])

    def publish_many(self, entries: list[tuple[str, str, int, str | None]]) -> None:
        """Make several versions live in one commit of the publish log: readers see all of the
        new versions or none of them."""
        if not entries:
            return
        rows = [(name, version, path or self.table_path(name, version), int(n)) for name, version, n, path in entries]
        log = self.spark.createDataFrame(rows, "name STRING, version STRING, path STRING, rows BIGINT") \
            .withColumn("published_at", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(self.publish_log_path)
        for name, version, path, n in rows:
            self._published[name] = (version, path, n)
            self._history.setdefault(name, []).append((version, path))
            if self.database and FOLDER_SEPARATOR not in path:
                self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM parquet.`{path}`")

    def superseded(self) -> DataFrame:
        """``(name, version, folder)`` of published versions older than a table's live and previous one.

        Folders that a kept version still uses are left out. Earlier runs wrote these, so it is for the
        warehouse's owner to remove them; ``retire`` removes only what its own instance wrote.
        """
        log = self._try_read(self.publish_log_path)
        if log is None:
            return self.spark.createDataFrame([], "name STRING, version STRING, folder STRING")
        age = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("published_at"), F.desc("version")))
        folders = log.withColumn("age", age).withColumn("folder", F.explode(F.split("path", FOLDER_SEPARATOR)))
        kept = folders.where("age <= 2").select("folder")
        return folders.where("age > 2").join(kept, "folder", "left_anti").select("name", "version", "folder").distinct()

    def retire(self) -> None:
        """Remove the versions that this instance wrote, but for the live and the previous one of every table.

        Rejected candidates go as well. Versions from earlier runs are left alone.
        """
        kept = {folder for published in self._history.values() for _, path in published[-2:] for folder in path.split(FOLDER_SEPARATOR)}
        for path in self._stored - kept:
            self._remove(path)

    def discard(self, name: str, version: str) -> None:
        """Remove a version that this instance wrote and did not publish."""
        self._remove(self.table_path(name, version))

    def _remove(self, path: str) -> None:
        self._stored.remove(path)
        self._schemas.pop(path, None)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def standing(self, name: str, version: str) -> str:
        """Whether ``version`` of ``name`` is ``live``, the ``previous`` one or ``removed``."""
        newest_first = [published for published, _ in reversed(self._history.get(name, []))]
        return dict(zip(newest_first[:2], ("live", "previous"))).get(version, "removed")

    def live_versions(self) -> DataFrame:
        log = self._try_read(self.publish_log_path)
        if log is None:
            return self.spark.createDataFrame([], "name STRING, version STRING, path STRING, rows BIGINT")
        return log.groupBy("name").agg(
            F.max_by("version", F.struct("published_at", "version")).alias("version"),
            F.max_by("path", F.struct("published_at", "version")).alias("path"),
            F.max_by("rows", F.struct("published_at", "version")).alias("rows"))

    def live_rows(self) -> dict[str, int]:
        """Rows of the live version of every published table (one row per table name)."""
        known = {r["name"]: int(r["rows"]) for r in self.live_versions().collect()}
        known.update({name: n for name, (_, _, n) in self._published.items()})
        return known

    def _live_entry(self, name: str) -> tuple[str, str, int] | None:
        if name in self._published:
            return self._published[name]
        row = self.live_versions().where(F.col("name") == name).first()
        return (row["version"], row["path"], int(row["rows"])) if row else None

    def live(self, name: str) -> tuple[str | None, int]:
        """(version, rows) of the live version of ``name``; (None, 0) if never published."""
        entry = self._live_entry(name)
        return (entry[0], entry[2]) if entry else (None, 0)

    def live_path(self, name: str) -> str | None:
        entry = self._live_entry(name)
        return entry[1] if entry else None

    def read(self, name: str) -> DataFrame:
        path = self.live_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has never been published")
        return self._read_path(path)

    def overwrite(self, name: str, df: DataFrame, sort_by: list | None = None) -> tuple[str, int]:
        """Replace ``name`` with ``df``: write a version, then publish it unconditionally."""
        version, rows = self.write_version(name, df, sort_by)
        self.publish(name, version, rows)
        return version, rows

    def guarded_publish(self, name: str, df: DataFrame, sort_by: list | None = None,
                        live_rows: int | None = None) -> PublishResult:
        """Write the candidate, then publish it only if the guard passes; a rejected candidate
        leaves the live version untouched."""
        version, rows = self.write_version(name, df, sort_by)
        return self.decide(name, version, rows, live_rows=live_rows)

    def decide(self, name: str, version: str, rows: int, path: str | None = None,
               live_rows: int | None = None, publish: bool = True) -> PublishResult:
        """Apply the guard to a written candidate and, with ``publish``, publish it if it passes."""
        if live_rows is None:
            _, live_rows = self.live(name)
        ok, reason = guard_decision(live_rows, rows)
        if ok and publish:
            self.publish(name, version, rows, path)
        return PublishResult(name, live_rows, rows, ok, reason, version)
