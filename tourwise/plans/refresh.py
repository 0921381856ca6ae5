"""Refresh cycles: full reload, incremental cycle, and the guarded publication of the marts.

Stage tables, flats and the booked-tours relation that eight marts share are written to the
warehouse before the marts read them. That cuts lineage (a lost executor recomputes from the
written table, not from the raw logs) and computes each shared relation once per cycle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourwise import schemas
from tourwise.plans import flats, marts
from tourwise.plans.loads import ingest_change_logs, next_load_id
from tourwise.plans.model import Registry
from tourwise.session import new_run_folder
from tourwise.sources.sinks import PublishResult, Warehouse
from tourwise.sources.stages import plan_merge

MartBuilder = Callable[[Registry], DataFrame]
Item, Result = TypeVar("Item"), TypeVar("Result")
#: Tables written at the same time: while the last tasks of one end, those of the others use the free cores.
TABLES_AT_ONCE = 3


def at_once(spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """The results of ``work`` for each of the ``items``, in their order, with a few of them at work at a time."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        # Wrapped for each item, because Spark keeps the state of a running query in the properties of its thread.
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]]


def mart_builders(as_of: dt.date | str = marts.DEFAULT_AS_OF, base_url: str = marts.DEFAULT_BASE_URL,
                  seed: int = 0) -> dict[str, tuple[MartBuilder, list[Column] | None]]:
    """The fourteen dashboard tables: builder and stored order, None where the builder decides. Marts 6,
    13 and 14 are one relation published under three names."""
    return {
        "t_so_dashboard_1": (lambda r: marts.travellers_abroad(r, as_of), None),
        "t_so_dashboard_2": (marts.departures_by_month, None),
        "t_so_dashboard_3": (marts.departures, [F.col("created").desc_nulls_last()]),
        "t_so_dashboard_4": (lambda r: marts.tour_details(r, base_url), None),
        "t_so_dashboard_5": (marts.daily_presence, None),
        "t_so_dashboard_6": (marts.destinations, None),
        "t_so_dashboard_7": (marts.agent_tours, None),
        "t_so_dashboard_8": (lambda r: marts.agent_issuance_confirmed(r, base_url, seed), None),
        "t_so_dashboard_9": (lambda r: marts.agent_issuance(r, base_url), None),
        "t_so_dashboard_10": (marts.operator_sales, None),
        "t_so_dashboard_11": (marts.operator_status, None),
        "t_so_dashboard_12": (marts.agent_city_tours, None),
        "t_so_dashboard_13": (marts.destinations, None),
        "t_so_dashboard_14": (marts.destinations, None),
    }


#: Marts written in a way of their own, which stores the rows that their builder gives.
WRITERS: dict[str, Callable[[Warehouse, str, Registry], tuple[str, int]]] = {
    "t_so_dashboard_5": marts.write_daily_presence, "t_so_dashboard_7": marts.write_agent_tours}
SAME_AS = {"t_so_dashboard_13": "t_so_dashboard_6", "t_so_dashboard_14": "t_so_dashboard_6"}
PUBLISH_REPORT_DDL = "mart STRING, live_rows BIGINT, candidate_rows BIGINT, published BOOLEAN, reason STRING"


def write_flat(spark: SparkSession, name: str, df: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the flat ``name`` in the warehouse (a fresh one by default) and return it as stored."""
    warehouse = warehouse or Warehouse(spark, new_run_folder(spark, "warehouse"))
    warehouse.overwrite(name, df)
    return warehouse.read(name)


def write_group(warehouse: Warehouse, reg: Registry, builds: list[tuple[str, str, Callable[[Registry], DataFrame]]],
                ) -> list[tuple[str, int]]:
    """Write each ``(table, registry_name, build)``, then point ``reg`` at the stored copies and make the whole
    group live in one publish. Returns (table, rows)."""
    written = at_once(warehouse.spark, lambda b: warehouse.write_version(b[0], b[2](reg)), builds)
    for (table, provided_as, _), (version, _) in zip(builds, written):
        reg.provide(provided_as, warehouse.read_version(table, version))
    warehouse.publish_many([(table, version, rows, None) for (table, _, _), (version, rows) in zip(builds, written)])
    return [(table, rows) for (table, _, _), (_, rows) in zip(builds, written)]


def materialise_shared(warehouse: Warehouse, reg: Registry) -> Registry:
    """Write the three flats and booked tours, and make ``reg`` read them from the warehouse."""
    write_group(warehouse, reg, [
        ("org_flat", "org_flat", flats.org_flat),
        ("ledger_flat", "ledger_flat", flats.ledger_flat),
        ("tour_flat", "tour_flat", flats.tour_flat),
    ])
    write_group(warehouse, reg, [("booked_tours", "booked_tours", flats.booked_tours)])
    return reg


def publish_marts(spark: SparkSession, warehouse: Warehouse, reg: Registry, guarded: bool = True,
                  live_rows: dict[str, int] | None = None, **params) -> list[PublishResult]:
    """Write every mart as a candidate, then publish together every one the guard accepts.

    All candidates are written before any decision; every mart is attempted, and a failure or
    rejection of one leaves the others (and its own live version) alone.
    """
    builders = mart_builders(**params)

    def write(name: str) -> tuple[str, int, str] | Exception:
        build, order = builders[name]
        try:
            version, rows = WRITERS[name](warehouse, name, reg) if name in WRITERS else warehouse.write_version(name, build(reg), order)
            return version, rows, warehouse.table_path(name, version)
        except Exception as err:  # one broken mart must not block the others
            return err

    own = [name for name in builders if SAME_AS.get(name) not in builders]
    first = dict(zip(own, at_once(warehouse.spark, write, own)))
    written = {}
    for name in builders:
        outcome = first.get(name) or first[SAME_AS[name]]
        written[name] = write(name) if name not in first and isinstance(outcome, Exception) else outcome
    # Live row counts: one small job over the publish log (one row per table), given ones on top.
    failed = any(isinstance(o, Exception) for o in written.values())
    current = warehouse.live_rows() if guarded or failed else {}
    current.update(live_rows or {})
    results, accepted = [], []
    for name, outcome in written.items():
        live = current.get(name, 0)
        if isinstance(outcome, Exception):
            results.append(PublishResult(name, live, 0, False, f"failed: {type(outcome).__name__}", ""))
            continue
        version, rows, path = outcome
        if guarded:
            result = warehouse.decide(name, version, rows, path, live_rows=live, publish=False)
        else:
            result = PublishResult(name, live, rows, True, "ok", version)
        if result.published:
            accepted.append((name, version, rows, path))
        results.append(result)
    warehouse.publish_many(accepted)
    return results


def publish_report(spark: SparkSession, results: list[PublishResult]) -> DataFrame:
    rows = [(r.name, r.live_rows, r.candidate_rows, r.published, r.reason) for r in results]
    return spark.createDataFrame(rows, PUBLISH_REPORT_DDL)


CYCLE_REPORT_DDL = "step STRING, name STRING, rows BIGINT, status STRING"


def full_reload(spark: SparkSession, warehouse: Warehouse, sources: Registry, **params) -> DataFrame:
    """Copy every source whole (a change log's copy is its current state), rebuild the flats
    and the marts, and replace each target without the guard."""
    reg = Registry(spark, sources.table)
    # A change log's copy stands in for its current state; a geography copy for the table itself.
    snapshots = write_group(warehouse, reg, [
        (f"snapshot_{name}", f"{'state' if name in schemas.CHANGE_LOGS else 'table'}:{name}",
         lambda _, n=name: sources.state(n))
        for name in (*schemas.CHANGE_LOGS, *schemas.GEOGRAPHY)])
    report = [("snapshot", table.removeprefix("snapshot_"), rows, "ok") for table, rows in snapshots]
    materialise_shared(warehouse, reg)
    for r in publish_marts(spark, warehouse, reg, guarded=False, **params):
        report.append(("mart", r.name, r.candidate_rows, r.reason))
    return spark.createDataFrame(report, CYCLE_REPORT_DDL)


def stage_of(log: str) -> str:
    return f"stage_{log}"


def create_stages(warehouse: Warehouse, raw_base: dict[str, DataFrame]) -> None:
    """Build the stage of every log that has none, from all rows stored so far."""
    missing = {name: warehouse.newest_load(name) for name in schemas.CHANGE_LOGS if warehouse.live_path(stage_of(name)) is None}
    merge_logs(warehouse, {name: warehouse.raw(name, raw_base.get(name)) for name in missing})
    for name, newest in missing.items():
        warehouse.note_merged(stage_of(name), newest)


def merge_logs(warehouse: Warehouse, updates: dict[str, DataFrame]) -> None:
    """Merge change rows of several logs into their stages, which go live together."""
    merged = at_once(warehouse.spark, lambda name: plan_merge(warehouse, stage_of(name), updates[name]), updates)
    warehouse.publish_many([entry for entry in merged if entry])


def merge_new_loads(warehouse: Warehouse) -> list[tuple[str, int]]:
    """Merge the loads that each stage hasn't seen into it. Returns (log, rows of the stage).

    What was merged is noted afterwards, so a stop between the two only merges the same loads again, which changes nothing.
    """
    merged = warehouse.merged_loads()
    newest = {name: warehouse.newest_load(name) for name in schemas.CHANGE_LOGS}
    new = {name: load for name, load in newest.items() if load > merged.get(stage_of(name), -1)}
    merge_logs(warehouse, {name: warehouse.loads_since(name, merged.get(stage_of(name), -1)) for name in new})
    for name, load in new.items():
        warehouse.note_merged(stage_of(name), load)
    return [(name, warehouse.live(stage_of(name))[1]) for name in schemas.CHANGE_LOGS]


def incremental_cycle(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                      raw_base: dict[str, DataFrame], geography: dict[str, DataFrame], base_marks: DataFrame,
                      **params) -> DataFrame:
    """One cycle: load every log's changes since its watermark, merge them into the stored current
    state, rebuild the flats and all marts, and publish the marts behind the row-count guard.

    Only the first cycle of a warehouse reads the logs whole; later ones read the loads since the last.
    """
    report = []
    create_stages(warehouse, raw_base)
    marks = warehouse.load_marks(base_marks)
    loads = ingest_change_logs(spark, warehouse, sources, marks, next_load_id())
    for r in loads.collect():
        report.append(("load", r["table_name"], r["rows_read"], r["status"]))
    report += [("stage", name, rows, "ok") for name, rows in merge_new_loads(warehouse)]
    reg = Registry(spark, geography.__getitem__)
    for name in schemas.CHANGE_LOGS:
        reg.provide(f"state:{name}", warehouse.read(stage_of(name)))
    materialise_shared(warehouse, reg)
    for r in publish_marts(spark, warehouse, reg, guarded=True, **params):
        report.append(("mart", r.name, r.candidate_rows, r.reason))
    warehouse.retire()
    return spark.createDataFrame(report, CYCLE_REPORT_DDL)


REPLAY_REPORT_DDL = f"as_of_date DATE, {PUBLISH_REPORT_DDL}, version STRING"


def replay(spark: SparkSession, warehouse: Warehouse, logs: dict[str, DataFrame], geography: dict[str, DataFrame],
           loads: DataFrame, report_days: list[dt.date], **params) -> DataFrame:
    """Run a refresh cycle for each of the ascending ``report_days``, with the loads started by the end of that day.

    Each cycle merges only the loads since the cycle before into the stored current state. Returns a row per day and
    mart, with what became of the mart's version after the last cycle: ``live``, ``previous`` or ``removed``.
    """
    results, taken = [], None
    for cycle, day in enumerate(report_days):
        newest = loads.where(F.col("started_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp")).agg(F.max("load_id")).first()[0]
        new = F.lit(False) if newest is None else F.col("load_id") <= newest
        if taken is not None:
            new = new & (F.col("load_id") > taken)
        taken = newest
        reg = Registry(spark, geography.__getitem__)
        batches = at_once(warehouse.spark, lambda name: warehouse.append_batch(name, logs[name].where(new), cycle), logs)
        merge_logs(warehouse, dict(zip(logs, batches)))
        for name in logs:
            reg.provide(f"state:{name}", warehouse.read(stage_of(name)))
        materialise_shared(warehouse, reg)
        results += [(day, r) for r in publish_marts(spark, warehouse, reg, as_of=day, **params)]
        warehouse.retire()
    return spark.createDataFrame(
        [(day, r.name, r.live_rows, r.candidate_rows, r.published, r.reason, warehouse.standing(r.name, r.version)) for day, r in results],
        REPLAY_REPORT_DDL)
