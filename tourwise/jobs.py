"""One entry point per job: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the source tables as ``<name>.parquet``. Jobs that write (flats,
loads, publishes, streams) return what they wrote, read back. Those with a ``warehouse`` parameter
write to the warehouse in that folder, so that a later call finds what earlier ones left; without it
they write under a fresh folder below the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourwise import schemas
from tourwise.functions import temporal
from tourwise.functions.text import decode_utf8_lenient
from tourwise.operators import cleanse, quality
from tourwise.operators import watermark as wm
from tourwise.operators.current_state import current_state
from tourwise.plans import audits, compaction, flats, loads, marts, presence_updates, refresh, settlements
from tourwise.plans.model import Registry
from tourwise.session import new_run_folder, spark_job
from tourwise.sources.sinks import Warehouse
from tourwise.sources.stages import merge_into_stage
from tourwise.sources.tables import read_table, table_path


def _registry(spark: SparkSession, root: str) -> Registry:
    return Registry.from_root(spark, root)


# ------------------------------------------------------------------ flats and shared relations

@spark_job
def org_flat_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Organisations with their profiles, written as a table (replacing the previous one)."""
    from tourwise.plans.refresh import write_flat
    return write_flat(spark, "org_flat", flats.org_flat(_registry(spark, root)), _warehouse(spark, warehouse))


@spark_job
def ledger_flat_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Accounts with their ledger entries, written as a table."""
    from tourwise.plans.refresh import write_flat
    return write_flat(spark, "ledger_flat", flats.ledger_flat(_registry(spark, root)), _warehouse(spark, warehouse))


@spark_job
def tour_flat_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tours with their legs (one row per leg), written as a table."""
    from tourwise.plans.refresh import write_flat
    return write_flat(spark, "tour_flat", flats.tour_flat(_registry(spark, root)), _warehouse(spark, warehouse))


@spark_job
def booked_tours(spark: SparkSession, root: str) -> DataFrame:
    return flats.booked_tours(_registry(spark, root))


@spark_job
def operator_names(spark: SparkSession, root: str) -> DataFrame:
    return flats.operator_names(_registry(spark, root))


@spark_job
def agent_directory(spark: SparkSession, root: str, agents_only: bool = True) -> DataFrame:
    return flats.agent_directory(_registry(spark, root), agents_only)


@spark_job
def agent_city(spark: SparkSession, root: str) -> DataFrame:
    return flats.agent_city(_registry(spark, root))


@spark_job
def departure_geography(spark: SparkSession, root: str) -> DataFrame:
    return flats.departure_geography(_registry(spark, root))


# ------------------------------------------------------------------ marts

@spark_job
def travellers_abroad(spark: SparkSession, root: str, as_of: dt.date | str = marts.DEFAULT_AS_OF) -> DataFrame:
    return marts.travellers_abroad(_registry(spark, root), as_of)


@spark_job
def travellers_abroad_by_country(spark: SparkSession, root: str,
                                 as_of: dt.date | str = marts.DEFAULT_AS_OF) -> DataFrame:
    return marts.travellers_abroad(_registry(spark, root), as_of, by_operator=False)


@spark_job
def travellers_abroad_history(spark: SparkSession, root: str, from_date: dt.date | str = "2024-10-01",
                              to_date: dt.date | str = "2024-12-31") -> DataFrame:
    reg = _registry(spark, root)
    return marts.travellers_abroad_history_of(reg.state("tours"), flats.org_flat(reg), reg.dim("countries"),
                                              from_date, to_date)


@spark_job
def daily_presence(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_presence(_registry(spark, root))


@spark_job
def daily_presence_trade_names(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_presence(_registry(spark, root), operator_name_column="d4_tourfirmname")


@spark_job
def daily_presence_approx(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return marts.daily_presence_approx_of(reg.state("tours"), reg.dim("countries"), reg.dim("airports"))


@spark_job
def departures_by_month(spark: SparkSession, root: str) -> DataFrame:
    return marts.departures_by_month(_registry(spark, root))


@spark_job
def departures(spark: SparkSession, root: str) -> DataFrame:
    """Stored newest creation first."""
    return marts.departures(_registry(spark, root)).orderBy(F.col("created").desc_nulls_last())


@spark_job
def tour_details(spark: SparkSession, root: str, base_url: str = marts.DEFAULT_BASE_URL) -> DataFrame:
    return marts.tour_details(_registry(spark, root), base_url)


@spark_job
def tour_details_unmatched(spark: SparkSession, root: str, base_url: str = marts.DEFAULT_BASE_URL) -> DataFrame:
    return marts.tour_details(_registry(spark, root), base_url, keep_unmatched=True)


@spark_job
def destinations(spark: SparkSession, root: str) -> DataFrame:
    return marts.destinations(_registry(spark, root))


@spark_job
def agent_tours(spark: SparkSession, root: str) -> DataFrame:
    """Stored in descending booking id order."""
    return marts.agent_tours(_registry(spark, root))


@spark_job
def agent_issuance(spark: SparkSession, root: str, base_url: str = marts.DEFAULT_BASE_URL) -> DataFrame:
    return marts.agent_issuance(_registry(spark, root), base_url)


@spark_job
def agent_issuance_confirmed(spark: SparkSession, root: str, base_url: str = marts.DEFAULT_BASE_URL,
                             seed: int = 0) -> DataFrame:
    return marts.agent_issuance_confirmed(_registry(spark, root), base_url, seed)


@spark_job
def operator_sales(spark: SparkSession, root: str) -> DataFrame:
    return marts.operator_sales(_registry(spark, root))


@spark_job
def operator_status(spark: SparkSession, root: str) -> DataFrame:
    return marts.operator_status(_registry(spark, root))


@spark_job
def agent_city_tours(spark: SparkSession, root: str) -> DataFrame:
    return marts.agent_city_tours(_registry(spark, root))


@spark_job
def agent_monthly_issuance(spark: SparkSession, root: str) -> DataFrame:
    return marts.agent_monthly_issuance_of(marts.agent_issuance(_registry(spark, root)))


@spark_job
def operator_agent_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bookings, entries and booked amount per month, operator and issuing agency."""
    return marts.operator_agent_matrix(_registry(spark, root))


@spark_job
def operator_monthly_bookings(spark: SparkSession, root: str) -> DataFrame:
    return marts.operator_monthly_bookings_of(marts.operator_sales(_registry(spark, root)))


@spark_job
def country_monthly_departures(spark: SparkSession, root: str) -> DataFrame:
    return marts.country_monthly_departures_of(marts.destinations(_registry(spark, root)))


# ------------------------------------------------------------------ cleansing of the extract

EXTRACT_DATE_COLUMNS = ["date_start", "date_end", "created"]
EXTRACT_TIMESTAMP_COLUMNS = ["changed"]
LOCAL_ZONE = "Asia/Almaty"


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tour_extract")


def _warehouse(spark: SparkSession, path: str | None = None) -> Warehouse:
    """The warehouse at ``path``, which outlives the call, or a fresh one."""
    return Warehouse(spark, path or new_run_folder(spark, "warehouse"))


def _marks(spark: SparkSession, root: str, store: Warehouse) -> DataFrame:
    """The source's watermark log with what earlier calls logged in the warehouse."""
    return store.load_marks(read_table(spark, root, "load_marks"))


@spark_job
def decode_binary_text(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root).select("rid", decode_utf8_lenient(F.col("number")).alias("number"))


@spark_job
def repair_dates(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root).select("rid", *[temporal.repair_date(F.col(c)).alias(c) for c in EXTRACT_DATE_COLUMNS])


@spark_job
def repair_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root).select("rid", temporal.repair_timestamp(F.col("changed")).alias("changed"))


@spark_job
def repair_timestamps_no_date(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root).select(
        "rid", temporal.repair_timestamp(F.col("changed"), date_fallback=False).alias("changed"))


@spark_job
def epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    ts = temporal.to_whole_seconds(temporal.repair_timestamp(F.col("changed")))
    return _extract(spark, root).select("rid", ts.alias("changed_ts"), F.unix_seconds(ts).alias("changed_epoch"))


@spark_job
def cleanse_by_column_list(spark: SparkSession, root: str,
                           date_columns=("date_start", "date_end", "created", "date_return"),
                           timestamp_columns=("changed", "first_seen")) -> DataFrame:
    return cleanse.cleanse_by_column_list(_extract(spark, root), date_columns, timestamp_columns)


@spark_job
def conform_to_target_schema(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.conform_to_schema(_extract(spark, root), schemas.schema("tours"))


@spark_job
def strict_temporal_validation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validate the extract strictly. Offending values go to the quarantine table and the load
    of the batch is refused; the quarantined rows are returned."""
    store = _warehouse(spark, warehouse)
    try:
        loads.strict_load(store, "tours", _extract(spark, root), "rid", EXTRACT_DATE_COLUMNS,
                          EXTRACT_TIMESTAMP_COLUMNS, schemas.schema("tours"), loads.next_load_id(),
                          quarantine="tour_extract_quarantine")
    except loads.QuarantineError:
        pass
    return store.read("tour_extract_quarantine")


@spark_job
def local_change_times(spark: SparkSession, root: str) -> DataFrame:
    tours = _registry(spark, root).state("tours")
    return tours.select("rid", F.col("changed").alias("changed_utc"),
                        temporal.in_zone(F.col("changed"), LOCAL_ZONE).alias("changed_local"))


# ------------------------------------------------------------------ quality reports

@spark_job
def bad_date_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.bad_date_counts(_extract(spark, root), EXTRACT_DATE_COLUMNS, EXTRACT_TIMESTAMP_COLUMNS)


@spark_job
def bad_value_samples(spark: SparkSession, root: str) -> DataFrame:
    return quality.bad_value_samples(_extract(spark, root), "rid", EXTRACT_DATE_COLUMNS, EXTRACT_TIMESTAMP_COLUMNS)


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in schemas.CHANGE_LOGS}


@spark_job
def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_reconciliation(_logs(spark, root), read_table(spark, root, "load_marks"))


@spark_job
def freshness_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name) for name in (*schemas.CHANGE_LOGS, *schemas.GEOGRAPHY)}
    return quality.freshness_profile(tables)


@spark_job
def newest_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.newest_rows(read_table(spark, root, "tours"))


@spark_job
def trip_span_outliers(spark: SparkSession, root: str, max_days: int = 366) -> DataFrame:
    return quality.trip_span_outliers(_registry(spark, root).state("tours"), max_days)


@spark_job
def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return quality.orphan_bookings(reg.state("ledger"), reg.state("tours"))


@spark_job
def watermark_rewinds(spark: SparkSession, root: str) -> DataFrame:
    return quality.watermark_rewinds(read_table(spark, root, "load_marks"))


@spark_job
def future_dated_rows(spark: SparkSession, root: str,
                      cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    return quality.future_dated_rows(_logs(spark, root), cutoff)


@spark_job
def late_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_versions(read_table(spark, root, "tours"))


@spark_job
def raw_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_duplicate_profile(_logs(spark, root))


@spark_job
def bin_fanout(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return quality.bin_fanout(flats.tour_flat(reg), flats.org_flat(reg))


# ------------------------------------------------------------------ audits and histories

@spark_job
def tour_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.tour_history(read_table(spark, root, "tours"))


@spark_job
def missed_source_changes(spark: SparkSession, root: str) -> DataFrame:
    return audits.missed_source_changes(_extract(spark, root), _registry(spark, root).state("tours"))


@spark_job
def org_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return audits.org_identity_groups(read_table(spark, root, "orgs"))


@spark_job
def ledger_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return audits.ledger_balance_drift(reg.table("accounts"), reg.state("ledger"))


@spark_job
def tour_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.tour_change_audit(read_table(spark, root, "tours"))


@spark_job
def account_statements(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return settlements.account_statements(reg.state("accounts"), reg.state("ledger"))


@spark_job
def booking_charge_audit(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return settlements.booking_charge_audit(reg.state("tours"), reg.state("accounts"), reg.state("ledger"))


@spark_job
def leg_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root)
    return audits.leg_sequence_gaps(reg.state("tours"), reg.state("tour_legs"), reg.table("leg_positions"))


@spark_job
def load_lag_profile(spark: SparkSession, root: str, limit_seconds: int = 2100) -> DataFrame:
    """By default lags count as too long beyond the 30 minutes between loads and the 5-minute overlap."""
    return audits.load_lag_profile(_logs(spark, root), read_table(spark, root, "loads"), limit_seconds)


@spark_job
def stranded_travellers(spark: SparkSession, root: str, as_of: dt.date | str = marts.DEFAULT_AS_OF) -> DataFrame:
    return audits.stranded_travellers(_registry(spark, root), as_of)


@spark_job
def booking_tour_defaults(spark: SparkSession, root: str) -> DataFrame:
    return audits.booking_tour_defaults(_registry(spark, root))


# ------------------------------------------------------------------ watermarks and state

@spark_job
def current_watermark(spark: SparkSession, root: str) -> DataFrame:
    return wm.current_watermarks(read_table(spark, root, "load_marks"))


@spark_job
def change_scan(spark: SparkSession, root: str) -> DataFrame:
    w = wm.watermark_of(read_table(spark, root, "load_marks"), "tours")
    return wm.change_scan(read_table(spark, root, "tours"), w)


@spark_job
def advance_watermark(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the tours changed since the watermark, then return the watermark entry appended
    after the rows were written (no row when the watermark did not move)."""
    store = _warehouse(spark, warehouse)
    tours = read_table(spark, root, "tours")
    report = loads.incremental_load(store, "tours", tours.select(*schemas.columns("tours")),
                                    _marks(spark, root, store), loads.next_load_id())
    appended = store.load_marks()
    if report.new_watermark is None:
        return appended.limit(0)
    # The watermark only moves forward, so the entry just appended is the largest.
    return appended.where(F.col("table_name") == "tours").orderBy(F.desc("last_changed")).limit(1)


@spark_job
def current_state_tours(spark: SparkSession, root: str) -> DataFrame:
    return current_state(read_table(spark, root, "tours"))


@spark_job
def current_state_ledger(spark: SparkSession, root: str) -> DataFrame:
    return current_state(read_table(spark, root, "ledger"))


@spark_job
def upsert_stage_tours(spark: SparkSession, root: str, batches: int = 4, warehouse: str | None = None) -> DataFrame:
    """Merge the tour loads into a stage table in load order, in ``batches`` merges over
    consecutive load ranges, then replay the last range (which changes nothing)."""
    store = _warehouse(spark, warehouse)
    tours = read_table(spark, root, "tours")
    bounds = tours.agg(F.min("load_id"), F.max("load_id")).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    step = max(1, -(-(hi - lo + 1) // batches))
    ranges = [(start, min(hi, start + step - 1)) for start in range(lo, hi + 1, step)]
    for start, end in [*ranges, ranges[-1]]:
        merge_into_stage(store, "stage_tours", tours.where(F.col("load_id").between(start, end)))
    return store.read("stage_tours")


# ------------------------------------------------------------------ loads

@spark_job
def incremental_load_tours(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the extract's rows changed since the tours watermark into the raw tours log and
    return the rows appended."""
    store = _warehouse(spark, warehouse)
    load_id = loads.next_load_id()
    loads.incremental_load(store, "tours", _extract(spark, root), _marks(spark, root, store), load_id,
                           target=schemas.schema("tours"))
    appended = store.appended_raw("tours")
    if appended is None:
        return spark.createDataFrame([], schemas.schema("tours"))
    return appended.where(F.col("load_id") == load_id).select(*schemas.columns("tours"))


@spark_job
def ingest_change_logs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    store = _warehouse(spark, warehouse)
    sources = {name: read_table(spark, root, name).select(*schemas.columns(name)) for name in schemas.CHANGE_LOGS}
    return loads.ingest_change_logs(spark, store, sources, _marks(spark, root, store))


@spark_job
def compact_change_logs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the six change logs without copies, in order of change time, and list the rows kept."""
    return compaction.compact_logs(_warehouse(spark, warehouse), _logs(spark, root))


@spark_job
def incremental_daily_presence(spark: SparkSession, root: str, stored_load: int = 16800, warehouse: str | None = None) -> DataFrame:
    """Store the daily presence mart as of load ``stored_load``, update it with all later loads, and list the rows that changed."""
    store, reg = _warehouse(spark, warehouse), _registry(spark, root)
    stored = Registry(spark, lambda name: reg.table(name).where(F.col("load_id") <= stored_load))
    dimensions = reg.dim("countries"), reg.dim("airports")
    presence_updates.build_presence(store, stored.table("tours"), flats.operator_names(stored), *dimensions)
    return presence_updates.update_presence(store, reg.table("tours").where(F.col("load_id") > stored_load), flats.operator_names(reg), *dimensions)


@spark_job
def snapshot_geography(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    store = _warehouse(spark, warehouse)
    return loads.snapshot_tables(spark, store, {n: read_table(spark, root, n) for n in schemas.GEOGRAPHY})


# ------------------------------------------------------------------ refresh cycles

@spark_job
def guarded_mart_publish(spark: SparkSession, root: str, live_rows: dict[str, int] | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Build the fourteen marts as candidates and publish each that passes the guard against
    ``live_rows`` (by default, what the warehouse has live: nothing in a fresh one)."""
    store = _warehouse(spark, warehouse)
    reg = _registry(spark, root)
    refresh.materialise_shared(store, reg)
    results = refresh.publish_marts(spark, store, reg, guarded=True, live_rows=live_rows)
    return refresh.publish_report(spark, results)


@spark_job
def full_reload_refresh(spark: SparkSession, root: str, warehouse: str | None = None,
                        as_of: dt.date | str = marts.DEFAULT_AS_OF) -> DataFrame:
    return refresh.full_reload(spark, _warehouse(spark, warehouse), _registry(spark, root), as_of=as_of)


@spark_job
def refresh_replay(spark: SparkSession, root: str, warehouse: str | None = None,
                   report_days: tuple[dt.date, ...] = (dt.date(2024, 10, 15), dt.date(2024, 11, 15), dt.date(2024, 12, 15))) -> DataFrame:
    """Refresh cycles on successive report days in one warehouse, which should be empty at the start."""
    reg = _registry(spark, root)
    return refresh.replay(spark, _warehouse(spark, warehouse), {name: reg.table(name) for name in schemas.CHANGE_LOGS},
                          {name: reg.table(name) for name in schemas.GEOGRAPHY}, read_table(spark, root, "loads"), list(report_days))


@spark_job
def incremental_refresh_cycle(spark: SparkSession, root: str, warehouse: str | None = None,
                              as_of: dt.date | str = marts.DEFAULT_AS_OF) -> DataFrame:
    """One incremental cycle. The given logs are both what the loader stored so far and the
    change source the cycle scans from each watermark."""
    store = _warehouse(spark, warehouse)
    logs = {name: read_table(spark, root, name) for name in schemas.CHANGE_LOGS}
    sources = {name: df.select(*schemas.columns(name)) for name, df in logs.items()}
    geography = {name: read_table(spark, root, name) for name in schemas.GEOGRAPHY}
    return refresh.incremental_cycle(spark, store, sources, logs, geography,
                                     read_table(spark, root, "load_marks"), as_of=as_of)


@spark_job
def continuous_refresh_stream(spark: SparkSession, root: str, cycles: int = 2) -> DataFrame:
    """Run the refresh cycle as a stream. The tours changes since the watermark are laid out as
    arriving loads and consumed in ``cycles`` micro-batches; the cycle log is returned."""
    from tourwise.streaming.refresh import read_cycles, start_refresh_stream
    from tourwise.streaming.state import land_by_load
    run = new_run_folder(spark, "continuous")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    marks = read_table(spark, root, "load_marks")
    logs = {name: read_table(spark, root, name) for name in schemas.CHANGE_LOGS}
    bound = wm.scan_bound(wm.watermark_of(marks, "tours"))
    land_by_load(logs["tours"].where(F.col("changed") >= F.lit(bound)), f"{run}/landing")
    raw_base = dict(logs)
    raw_base["tours"] = logs["tours"].where(F.col("changed") < F.lit(bound))
    sources = {name: df.select(*schemas.columns(name)) for name, df in logs.items()}
    geography = {name: read_table(spark, root, name) for name in schemas.GEOGRAPHY}
    files = len(spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/landing").inputFiles())
    query = start_refresh_stream(spark, warehouse, f"{run}/landing", schemas.schema("tours", with_load_id=True),
                                 sources, raw_base, geography, marks, f"{run}/checkpoint",
                                 files_per_batch=max(1, -(-files // cycles)))
    query.awaitTermination()
    return read_cycles(spark, warehouse)


# ------------------------------------------------------------------ streams

def _landed(spark: SparkSession, root: str, store: Warehouse, name: str) -> tuple[str, int]:
    """Lay out the loads of a log that are new to the warehouse as files for a stream. Returns their folder and the
    number of files to take at once."""
    from tourwise.streaming.state import land_by_load
    landing, log = f"{store.root}/landing/{name}", read_table(spark, root, name)
    files = land_by_load(log, landing, after=store.merged_loads().get(f"landing_{name}"))
    store.note_merged(f"landing_{name}", log.agg(F.max("load_id")).first()[0])
    return landing, files


@spark_job
def streaming_account_balances(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Account balances kept by a stream over the ledger, laid out by load. Called again with the same
    ``warehouse``, it goes on with the loads that are new."""
    store = _warehouse(spark, warehouse)
    landing, files = _landed(spark, root, store, "ledger")
    settlements.start_balance_stream(spark, landing, schemas.schema("ledger", with_load_id=True), store, files).awaitTermination()
    return store.read(settlements.BALANCES)


@spark_job
def streaming_tour_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current tour state kept by a stream over the log, laid out by load. Called again with the same
    ``warehouse``, it goes on with the loads that are new."""
    from tourwise.streaming.state import start_state_stream
    store = _warehouse(spark, warehouse)
    schema = schemas.schema("tours", with_load_id=True)
    landing, files = _landed(spark, root, store, "tours")
    start_state_stream(spark, landing, schema, store, "stage_tours", store.progress_path("tour_state"), files_per_batch=files).awaitTermination()
    return store.read("stage_tours").select(*schema.fieldNames())


@spark_job
def streaming_ingest_tours(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleanse the extract's files as a stream into the raw tours log, and return what the log holds. Called
    again with the same ``warehouse``, it takes in only files that have arrived since."""
    from tourwise.streaming.ingest import start_ingest_stream
    from tourwise.streaming.state import files_at_once
    store, extract = _warehouse(spark, warehouse), _extract(spark, root)
    # A pattern, because a stream takes no single file by its plain name.
    start_ingest_stream(spark, table_path(root, "tour_extract") + "*", extract.schema, store, "tour_extract", files_at_once(extract)).awaitTermination()
    loaded = store.appended_raw("tours")
    return spark.createDataFrame([], schemas.schema("tours")) if loaded is None else loaded.select(*schemas.columns("tours"))
