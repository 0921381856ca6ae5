"""Dashboard marts.

Marts built on booked tours are row-level projections; the presence marts aggregate distinct
bookings. Every distinct count is computed in two steps (group by keys and booking id with
boolean flags, then count the flags) so that no measure makes Spark copy rows once per distinct
expression, and both steps pre-aggregate map-side, which keeps hot operators harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourwise.functions import labels as L
from tourwise.functions.text import trim_spaces
from tourwise.operators.relational import nonzero_slots
from tourwise.plans import flats
from tourwise.plans.model import Registry
from tourwise.sources.repeated import write_days, write_repeated
from tourwise.sources.sinks import Warehouse

COUNTRY_SLOTS: tuple[str, ...] = tuple(f"country{i}_id" for i in range(1, 7))
DEFAULT_AS_OF = dt.date(2024, 11, 15)
DEFAULT_BASE_URL = "https://example.org"
PRESENCE_KEY: tuple[str, ...] = ("country_id", "airport_iata", "touroperator_id")


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


# ------------------------------------------------------------------ trips and countries

def valid_trips(tours: DataFrame) -> DataFrame:
    """Enabled tours with a booking id and a start and end, the end not before the start."""
    return tours.where((F.col("enabled") == 1) & F.col("qid").isNotNull() & F.col("date_start").isNotNull()
                       & F.col("date_end").isNotNull() & (F.col("date_end") >= F.col("date_start")))


def reportable_countries(countries: DataFrame) -> DataFrame:
    """Enabled countries with a country code, names NULL as ''."""
    return countries.where((F.col("enabled") == 1) & F.col("country_code").isNotNull()
                           & (F.col("country_code") != "")).select(
        F.col("rid").alias("country_id"),
        F.coalesce(F.col("country"), F.lit("")).alias("country_ru"),
        F.coalesce(F.col("countryen"), F.lit("")).alias("country_en"),
        F.col("country_code"))


def trip_countries(trips: DataFrame, countries: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per trip and distinct destination country that is reportable.

    A country repeated in several slots counts once per booking anyway, so repeats are removed
    before anything multiplies rows.
    """
    exploded = trips.select(*cols, F.explode(F.array_distinct(nonzero_slots(COUNTRY_SLOTS))).alias("country_id"))
    return exploded.join(reportable_countries(countries).select("country_id"), "country_id", "left_semi")


# ------------------------------------------------------------------ daily presence

def presence_counts(trips: DataFrame, key: tuple[str, ...] = PRESENCE_KEY) -> DataFrame:
    """Per key and day: distinct bookings present (``in_country_cnt``), arriving and departing."""
    last = F.date_add("as_of_date", F.col("_days") - 1)
    days = presence_runs(trips, key).select(
        *key, "arrived_cnt", "departing_cnt", "in_country_cnt", F.posexplode(F.sequence("as_of_date", last)).alias("pos", "as_of_date"))
    first = F.col("pos") == 0
    return days.select(
        "as_of_date", *key, F.when(first, F.col("arrived_cnt")).otherwise(0).cast("bigint").alias("arrived_cnt"),
        F.when(first, F.col("departing_cnt")).otherwise(0).cast("bigint").alias("departing_cnt"), "in_country_cnt")


def presence_runs(trips: DataFrame, key: tuple[str, ...] = PRESENCE_KEY) -> DataFrame:
    """``presence_counts`` with one row for as many ``_days`` as the same bookings stay: ``as_of_date`` is the first of
    them, and only on that day do any arrive or depart.

    ``trips`` has the key columns, ``qid``, ``date_start`` and ``date_end``. Instead of one row
    per booking and day, each booking contributes interval events (+1 on its first day, -1
    after its last, a departure mark on its last) and a running sum per key gives the number
    present on every day. Only bookings that appear in one key with different intervals are
    expanded day by day, to count them once. The rows produced are the output rows, not
    bookings times days, and the window per key holds at most two events per calendar day.

    ``trips`` is read once, in one straight line of aggregations: the distinct intervals of each
    booking (map-side reduced, so a hot booking id shrinks before its shuffle), their number per
    booking (a window whose groups are bounded by the distinct date pairs, not by the rows), and
    the events. NULL key values are groups of their own.
    """
    k = list(key)
    s, e, day = F.col("date_start"), F.col("date_end"), F.col("day")

    def num(value: Column | int) -> Column:
        return (F.lit(value) if isinstance(value, int) else value).cast("bigint")

    def event(at: Column, delta: Column | int, arr: Column | int, dep: Column | int) -> Column:
        return F.struct(at.alias("day"), num(delta).alias("delta"), num(arr).alias("arr"), num(dep).alias("dep"))

    intervals = (trips.select(*k, "qid", "date_start", "date_end").distinct()
                 .withColumn("_intervals", F.count(F.lit(1)).over(Window.partitionBy(*k, "qid"))))
    single = F.col("_intervals") == 1
    # A booking with one interval in its key gives its three events directly; one with several
    # gives a presence mark per day (arrival and departure flags), merged per booking and day.
    marks = intervals.select(
        *k, F.when(~single, F.col("qid")).alias("_booking"),
        F.explode(F.when(single, F.array(event(s, 1, 1, 0), event(e, 0, 0, 1), event(F.date_add(e, 1), -1, 0, 0)))
                  .otherwise(F.transform(F.sequence(s, e), lambda d: event(d, 1, d == s, d == e)))).alias("m"),
    ).select(*k, "_booking", "m.*")
    # Single-interval events are summed per key and day (the NULL booking group); a multi-interval
    # booking is counted once per day it is present, then becomes +1 that day and -1 the next.
    one = F.col("_booking").isNull()
    merged = marks.groupBy(*k, "_booking", "day").agg(
        F.when(one, F.sum("delta")).otherwise(F.max("delta")).alias("delta"),
        F.when(one, F.sum("arr")).otherwise(F.max("arr")).alias("arr"),
        F.when(one, F.sum("dep")).otherwise(F.max("dep")).alias("dep"))
    events = merged.select(*k, F.explode(
        F.when(one, F.array(event(day, F.col("delta"), F.col("arr"), F.col("dep"))))
        .otherwise(F.array(event(day, 1, F.col("arr"), F.col("dep")), event(F.date_add(day, 1), -1, 0, 0)))
    ).alias("v")).select(*k, "v.*")

    per_day = events.groupBy(*k, "day").agg(
        F.sum("delta").alias("delta"), F.sum("arr").alias("arr"), F.sum("dep").alias("dep"))
    w = Window.partitionBy(*k).orderBy("day")
    segments = per_day.select(
        *k, "day", "arr", "dep",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("present"),
        F.lead("day").over(w).alias("next_day"),
    ).where(F.col("present") > 0)
    return segments.select(
        F.col("day").alias("as_of_date"), *k, F.col("arr").cast("bigint").alias("arrived_cnt"),
        F.col("dep").cast("bigint").alias("departing_cnt"), F.col("present").cast("bigint").alias("in_country_cnt"),
        F.coalesce(F.datediff("next_day", "day"), F.lit(1)).alias("_days"))


def presence_trips(tours: DataFrame, countries: DataFrame) -> DataFrame:
    """Trips by country, arrival airport ('' read as NULL) and operator (NULL read as 0)."""
    return trip_countries(
        valid_trips(tours), countries,
        F.nullif(F.col("airport_end"), F.lit("")).alias("airport_iata"),
        F.coalesce(F.col("tid"), F.lit(0).cast("bigint")).alias("touroperator_id"),
        "qid", "date_start", "date_end")


def airport_names(airports: DataFrame) -> DataFrame:
    """Enabled airports by code, names NULL as 'Нет данных'; identical name pairs once."""
    return airports.where(F.col("enabled") == 1).select(
        F.col("iata").alias("_iata"),
        F.coalesce(F.col("airport"), F.lit(L.NO_DATA)).alias("airport_ru"),
        F.coalesce(F.col("airport_en"), F.lit(L.NO_DATA)).alias("airport_en")).distinct()


DAILY_PRESENCE_COLUMNS = (
    "as_of_date", "as_of_date_ru", "country_id", "country_ru", "country_en", "country_code",
    "airport_iata", "airport_ru", "airport_en", "touroperator_id", "touroperator_name",
    "arrived_cnt", "departing_cnt", "in_country_cnt", "staying_only_cnt", "total_on_date_cnt")


def daily_presence_of(tours: DataFrame, operator_names: DataFrame, countries: DataFrame,
                      airports: DataFrame) -> DataFrame:
    """Per day, destination country, arrival airport and operator: bookings arriving,
    departing, present and staying. Names are attached after aggregating."""
    return named_presence(presence_counts(presence_trips(tours, countries)), operator_names, countries, airports)


def named_presence(counts: DataFrame, operator_names: DataFrame, countries: DataFrame, airports: DataFrame, *more: str) -> DataFrame:
    """``presence_counts`` with the names of countries, airports and operators, and ``more`` of its columns at the end."""
    named = (counts
             .join(reportable_countries(countries), "country_id")
             .join(airport_names(airports), F.col("airport_iata") == F.col("_iata"), "left")
             .join(operator_names, F.col("touroperator_id") == F.col("operator_id"), "left"))
    staying = F.greatest(F.lit(0).cast("bigint"),
                         F.col("in_country_cnt") - F.col("arrived_cnt") - F.col("departing_cnt"))
    return named.select(
        "as_of_date", L.display_date(F.col("as_of_date")).alias("as_of_date_ru"),
        "country_id", "country_ru", "country_en", "country_code",
        F.coalesce(F.col("airport_iata"), F.lit("")).alias("airport_iata"),
        F.coalesce(F.col("airport_ru"), F.lit(L.NO_DATA)).alias("airport_ru"),
        F.coalesce(F.col("airport_en"), F.lit(L.NO_DATA)).alias("airport_en"),
        "touroperator_id",
        F.coalesce(F.col("operator_name"), F.lit(L.NO_DATA)).alias("touroperator_name"),
        "arrived_cnt", "departing_cnt", "in_country_cnt", staying.alias("staying_only_cnt"),
        F.col("in_country_cnt").alias("total_on_date_cnt"), *more)


def write_daily_presence(warehouse: Warehouse, name: str, reg: Registry) -> tuple[str, int]:
    """Write the rows of ``daily_presence`` as a version of ``name``, and return (version, rows).

    Names are looked up once for each run of days with the same bookings, and the tasks that write the rows
    repeat them column by column.
    """
    countries, airports = reg.dim("countries"), reg.dim("airports")
    runs = named_presence(presence_runs(presence_trips(reg.state("tours"), countries)), flats.operator_names(reg), countries, airports, "_days")
    later = {"arrived_cnt": None, "departing_cnt": None, "staying_only_cnt": "in_country_cnt"}
    return write_days(warehouse, name, runs, "as_of_date", "as_of_date_ru", later) or warehouse.write_version(name, daily_presence(reg))


def daily_presence(reg: Registry, operator_name_column: str = "d3_orgname") -> DataFrame:
    names = (flats.operator_names(reg) if operator_name_column == "d3_orgname"
             else flats.operator_names_of(flats.org_flat(reg), operator_name_column))
    return daily_presence_of(reg.state("tours"), names, reg.dim("countries"), reg.dim("airports"))


def daily_presence_approx_of(tours: DataFrame, countries: DataFrame, airports: DataFrame,
                             precision: int = 12) -> DataFrame:
    """The daily presence groups with HyperLogLog estimates of the distinct counts.

    Bookings with the same key, start and end are first folded into one sketch, and only those
    sketches are repeated for each day and united, so the rows expanded don't grow with the
    bookings. An estimate is capped by the number of contributing rows, and an empty measure is
    exactly 0. A sketch has 2^``precision`` registers: 12 give a standard error of 1.6 %.
    """
    stays = presence_trips(tours, countries).groupBy(*PRESENCE_KEY, "date_start", "date_end").agg(
        F.hll_sketch_agg(F.xxhash64("qid"), precision).alias("_sketch"), F.count(F.lit(1)).alias("_rows"))
    days = stays.select("*", F.explode(F.sequence("date_start", "date_end")).alias("as_of_date"))

    def estimate(counted: Column) -> Column:
        united = F.hll_sketch_estimate(F.hll_union_agg(F.when(counted, F.col("_sketch"))))
        return F.least(united, F.sum(F.when(counted, F.col("_rows")).otherwise(0)))

    agg = days.groupBy("as_of_date", *PRESENCE_KEY).agg(
        estimate(F.lit(True)).alias("in_country_cnt"),
        estimate(F.col("as_of_date") == F.col("date_start")).alias("arrived_cnt"),
        estimate(F.col("as_of_date") == F.col("date_end")).alias("departing_cnt"))
    named = agg.join(airport_names(airports), F.col("airport_iata") == F.col("_iata"), "left")
    return named.select(
        "as_of_date", "country_id", F.coalesce(F.col("airport_iata"), F.lit("")).alias("airport_iata"),
        "touroperator_id",
        F.coalesce(F.col("airport_ru"), F.lit(L.NO_DATA)).alias("airport_ru"),
        F.coalesce(F.col("airport_en"), F.lit(L.NO_DATA)).alias("airport_en"),
        F.col("in_country_cnt").cast("bigint"), F.col("arrived_cnt").cast("bigint"),
        F.col("departing_cnt").cast("bigint"))


# ------------------------------------------------------------------ travellers abroad

TRAVELLER_MEASURES = ("departed_prev_month_cnt", "departed_curr_month_cnt", "today_there_cnt",
                      "return_today_cnt", "return_tomorrow_cnt", "return_after_tomorrow_cnt")


def traveller_flags(t: Column) -> dict[str, Column]:
    """The six report conditions for a booking, for report day ``t``."""
    b = F.trunc(t, "month")
    ds, de = F.col("date_start"), F.col("date_end")
    return {
        "departed_prev_month_cnt": (ds >= F.add_months(b, -1)) & (ds < b),
        "departed_curr_month_cnt": (ds >= b) & (ds <= t),
        "today_there_cnt": (ds <= t) & (t < de),
        "return_today_cnt": de == t,
        "return_tomorrow_cnt": de == F.date_add(t, 1),
        "return_after_tomorrow_cnt": de == F.date_add(t, 2),
    }


def _operator_orgs(org_f: DataFrame) -> DataFrame:
    return org_f.where(F.col("d4_rid").isNotNull()).select(
        F.col("d4_rid").alias("_op_rid"), F.col("d3_orgname").alias("orgname"))


def _traveller_trips(tours: DataFrame, org_f: DataFrame | None,
                     countries: DataFrame) -> tuple[DataFrame, list[str]]:
    trips = valid_trips(tours)
    group: list[str] = []
    if org_f is not None:
        # Operator 1 owns a large share of tours: an inner join, split by adaptive execution.
        trips = trips.join(_operator_orgs(org_f), F.col("tid") == F.col("_op_rid"), "inner")
        group = ["orgname"]
    return trip_countries(trips, countries, *group, "qid", "date_start", "date_end"), group


def travellers_abroad_of(tours: DataFrame, org_f: DataFrame | None, countries: DataFrame,
                         as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per operator name (or per country only when ``org_f`` is None) and destination country:
    distinct bookings departed last and this month, abroad on the day and returning soon."""
    trips, group = _traveller_trips(tours, org_f, countries)
    t = _date(as_of)
    keys = [*group, "country_id"]
    flags = traveller_flags(t)
    per_booking = trips.groupBy(*keys, "qid").agg(*[F.max(c.cast("int")).alias(n) for n, c in flags.items()])
    counts = per_booking.groupBy(*keys).agg(*[F.count_if(F.col(n) == 1).alias(n) for n in flags])
    named = counts.join(reportable_countries(countries), "country_id")
    return named.select(
        t.alias("as_of_date"), L.display_date(t).alias("as_of_date_ru"), *group, "country_id",
        "country_ru", "country_en", "country_code", *TRAVELLER_MEASURES)


def travellers_abroad(reg: Registry, as_of: dt.date | str = DEFAULT_AS_OF, by_operator: bool = True) -> DataFrame:
    return travellers_abroad_of(reg.state("tours"), flats.org_flat(reg) if by_operator else None,
                                reg.dim("countries"), as_of)


def travellers_abroad_history_of(tours: DataFrame, org_f: DataFrame, countries: DataFrame,
                                 from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """The travellers-abroad report for every day of a range, as if run on each day.

    Each measure holds for a booking over a span of report days, so a trip gives two events per
    measure (+1 on the first day, -1 after the last) and running sums per group give the counts.
    Where trips of one booking overlap, a later trip only adds the days the earlier ones leave
    out. Events are summed map-side, so what is shuffled after that is bounded by groups times
    days. Every group appears on every day, as the daily report keeps all-zero groups.
    """
    trips, group = _traveller_trips(tours, org_f, countries)
    lo, hi = _date(from_date), _date(to_date)
    keys = [*group, "country_id"]
    ds, de = F.col("date_start"), F.col("date_end")
    in_order = Window.partitionBy(*keys, "qid").orderBy("date_start", "date_end")
    same_end = Window.partitionBy(*keys, "qid", "date_end").orderBy("date_start")
    month = F.trunc(ds, "month")
    spans = trips.select(*keys, "qid", "date_start", "date_end").distinct().select(
        *keys, "date_start", "date_end",
        F.when(month == F.lag(month).over(in_order), 0).otherwise(1).alias("_new_month"),
        F.greatest(ds, F.max(de).over(in_order.rowsBetween(Window.unboundedPreceding, -1))).alias("_abroad_from"),
        F.when(F.row_number().over(same_end) == 1, 1).otherwise(0).alias("_new_end"))

    def event(day: Column, measure: str, delta: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(TRAVELLER_MEASURES.index(measure)).alias("measure"),
                        delta.cast("bigint").alias("delta"))

    def span(measure: str, first: Column, last: Column, weight: Column) -> list[Column]:
        """Both events of a span; those of an empty span, or one before the range, cancel out."""
        start = F.greatest(first, lo)
        return [event(start, measure, weight), event(F.greatest(F.date_add(last, 1), start), measure, -weight)]

    next_month = F.add_months(month, 1)
    new_month, new_end = F.col("_new_month"), F.col("_new_end")
    events = spans.select(*keys, F.explode(F.array(
        event(lo, TRAVELLER_MEASURES[0], F.lit(0)),  # the group exists from the first day on
        *span("departed_prev_month_cnt", next_month, F.last_day(next_month), new_month),
        *span("departed_curr_month_cnt", ds, F.last_day(ds), new_month),
        *span("today_there_cnt", F.col("_abroad_from"), F.date_sub(de, 1), F.lit(1)),
        *span("return_today_cnt", de, de, new_end),
        *span("return_tomorrow_cnt", F.date_sub(de, 1), F.date_sub(de, 1), new_end),
        *span("return_after_tomorrow_cnt", F.date_sub(de, 2), F.date_sub(de, 2), new_end))).alias("e"))
    changes = (events.select(*keys, "e.*").where(F.col("day") <= hi).groupBy(*keys, "day").agg(
        *[F.sum(F.when(F.col("measure") == i, F.col("delta")).otherwise(0)).alias(n)
          for i, n in enumerate(TRAVELLER_MEASURES)]))
    by_day = Window.partitionBy(*keys).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(*keys, "day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), hi).alias("_last"),
                            *[F.sum(n).over(so_far).alias(n) for n in TRAVELLER_MEASURES])
    return (levels.where(F.col("day") <= F.col("_last"))
            .select(F.explode(F.sequence("day", "_last")).alias("as_of_date"), *keys, *TRAVELLER_MEASURES))


# ------------------------------------------------------------------ marts on booked tours

def _created_parts(created: str = "created") -> list[Column]:
    return [F.col(created), F.year(created).alias("year"), F.month(created).alias("month")]


def with_departure(d1: DataFrame, geography: DataFrame) -> DataFrame:
    """Booked tours with the departure city and country of ``airport_start`` (exact code,
    one row per matching airport, NULL when none)."""
    g = geography.select(F.col("iata").alias("_iata"), "city", "country")
    return d1.join(g, F.col("airport_start") == F.col("_iata"), "left")


def departures_by_month_of(d1: DataFrame, geography: DataFrame) -> DataFrame:
    return with_departure(d1, geography).select(
        *_created_parts(), L.month_name_ru(F.col("created")).alias("month_russian"), "qid", "orgname",
        F.col("airport_start").alias("airport"), "country", "city")


def departures_of(d1: DataFrame, geography: DataFrame) -> DataFrame:
    return with_departure(d1, geography).select(
        *_created_parts(), "qid", "orgname", F.col("airport_start").alias("airport"), "city", "country")


def with_destination(d1: DataFrame, countries: DataFrame) -> DataFrame:
    """Booked tours with the name of their first destination country (enabled ignored)."""
    c = countries.select(F.col("rid").alias("_country_rid"), "country")
    return d1.join(c, F.col("country1_id") == F.col("_country_rid"), "left")


def tour_details_of(d1: DataFrame, countries: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    url = F.concat(F.lit(base_url.rstrip("/") + "/queries/"), F.col("number"), F.lit("/view"))
    return with_destination(d1, countries).select(
        "created", F.col("number").alias("tourcode"), url.alias("tourcode_url"),
        F.col("orgname").alias("touragent"), "qid", "date_start", "date_end", "airlines",
        F.col("airport_start").alias("airport_kz"), F.col("airport_end").alias("airport_dest"),
        "country", "passport", "note", "sub_date_start", "sub_date_end", "sub_airlines", "sub_airport")


def destinations_of(d1: DataFrame, countries: DataFrame) -> DataFrame:
    return with_destination(d1, countries).select(
        *_created_parts(), L.month_name_ru(F.col("created")).alias("month_russian"), "orgname", "qid", "country")


def operator_sales_of(d1: DataFrame) -> DataFrame:
    return d1.select(*_created_parts(), L.month_name_ru(F.col("created")).alias("month_russian"), "orgname", "qid")


def operator_status_of(d1: DataFrame) -> DataFrame:
    return d1.select(
        "created", F.year("created").alias("year"), "orgname", "allow_auto_tour",
        L.yes_no(F.col("allow_auto_tour")).alias("allow_auto_tour_russian"), "from_cabinet",
        "list", L.list_label(F.col("list")).alias("list_russian"), "passport", "qid")


def departures_by_month(reg: Registry) -> DataFrame:
    return departures_by_month_of(flats.booked_tours(reg), flats.departure_geography(reg))


def departures(reg: Registry) -> DataFrame:
    return departures_of(flats.booked_tours(reg), flats.departure_geography(reg))


def tour_details(reg: Registry, base_url: str = DEFAULT_BASE_URL, keep_unmatched: bool = False) -> DataFrame:
    d1 = (flats.booked_tours_of(flats.org_flat(reg), flats.ledger_flat(reg), flats.tour_flat(reg), keep_unmatched=True)
          if keep_unmatched else flats.booked_tours(reg))
    return tour_details_of(d1, reg.dim("countries"), base_url)


def destinations(reg: Registry) -> DataFrame:
    return destinations_of(flats.booked_tours(reg), reg.dim("countries"))


def operator_sales(reg: Registry) -> DataFrame:
    return operator_sales_of(flats.booked_tours(reg))


def operator_status(reg: Registry) -> DataFrame:
    return operator_status_of(flats.booked_tours(reg))


# ------------------------------------------------------------------ agency marts

def _label_or(c: Column, label: str) -> Column:
    """``label`` for NULL or '', the trimmed value otherwise."""
    return F.when(c.isNull() | (c == ""), F.lit(label)).otherwise(trim_spaces(c))


#: Holders of one agency number beyond which they only meet the tours after these are in order.
MANY_HOLDERS = 100


def _tours_with_holders(tour_f: DataFrame, org_f: DataFrame, many: int) -> tuple[DataFrame, DataFrame]:
    """Tour leg rows in descending booking id order, each once for every label of its number's holders (``_label``, ``_n``
    times), and the holders of numbers that more than ``many`` organisations hold, whose rows come without any."""
    holders = (org_f.where(F.col("d3_bin").isNotNull())
               .groupBy(F.col("d3_bin").alias("_bin"),
                        _label_or(F.col("d4_tourfirmname"), L.UNKNOWN_ORGS).alias("_label"))
               .agg(F.count("*").alias("_n"))
               .withColumn("_holders", F.sum("_n").over(Window.partitionBy("_bin"))))
    few = holders.where(F.col("_holders") <= many).drop("_holders")
    crowd = holders.where(F.col("_holders") > many).select(
        F.col("_bin").alias("_crowd_bin"), F.col("_label").alias("_crowd_label"), "_n")
    rows = tour_f.select("touragent_bin", "qid", "created")
    newest_first = F.col("qid").desc_nulls_last()
    # A few parts for each core: by their size before they multiply, the rows would be dealt over too few tasks.
    parts = 4 * tour_f.sparkSession.sparkContext.defaultParallelism
    in_order = (rows.join(few, F.col("touragent_bin") == F.col("_bin"), "left").drop("_bin")
                .repartitionByRange(parts, newest_first).sortWithinPartitions(newest_first))
    # What follows from other columns is added last, so that no shuffle or sort carries it.
    return in_order.select(
        "touragent_bin", _label_or(F.col("touragent_bin"), L.UNKNOWN_BIN).alias("bin"), "qid", *_created_parts(),
        F.coalesce("_label", F.lit(L.UNKNOWN_ORGS)).alias("_label"), "_n"), crowd


def agent_tours_of(tour_f: DataFrame, org_f: DataFrame, many: int = MANY_HOLDERS) -> DataFrame:
    """Every tour leg row with its agency number and the trade names of the organisations
    holding exactly that number (one row per match, '' matching ''), newest booking id first.

    Thousands of organisations leave their number blank, and so do thousands of tours, so that the
    matches outnumber both tables by far. The rows are therefore put in order before they multiply:
    numbers with up to ``many`` holders are joined as (label, multiplicity) before the sort and
    repeated after it. The holders of the few other numbers are sent to the sorted rows, which
    stay where they are.
    """
    in_order, crowd = _tours_with_holders(tour_f, org_f, many)
    repeated = in_order.select("*", F.explode(_times("_n")))
    each = crowd.select("_crowd_bin", "_crowd_label", F.explode(_times("_n")))
    matched = repeated.join(F.broadcast(each), F.col("touragent_bin") == F.col("_crowd_bin"), "left")
    return matched.select("bin", F.coalesce("_crowd_label", "_label").alias("orgname"), "qid", "created", "year", "month")


def write_agent_tours(warehouse: Warehouse, name: str, reg: Registry, many: int = MANY_HOLDERS) -> tuple[str, int]:
    """Write the rows of ``agent_tours`` as a version of ``name``, and return (version, rows).

    The matches of blank numbers are multiplied column by column in the tasks that write them, which takes a
    tenth of the time that single rows do.
    """
    flat = flats.tour_flat(reg), flats.org_flat(reg)
    in_order, crowd = _tours_with_holders(*flat, many)
    rows = in_order.select("bin", F.col("_label").alias("orgname"), "qid", "created", "year", "month",
                           F.col("touragent_bin").alias("_key"), F.coalesce("_n", F.lit(1)).alias("_times"))
    partners: dict[str, list[str]] = {}
    for number, label, n in crowd.collect():
        partners.setdefault(number, []).extend([label] * n)
    return write_repeated(warehouse, name, rows, "orgname", partners) or warehouse.write_version(name, agent_tours_of(*flat, many))


def _times(n: str) -> Column:
    """An array of as many elements as ``n`` says, one for NULL."""
    return F.array_repeat(F.lit(True), F.coalesce(F.col(n), F.lit(1)).cast("int"))


def agent_tours(reg: Registry) -> DataFrame:
    return agent_tours_of(flats.tour_flat(reg), flats.org_flat(reg))


def _issuing_agents(tour_f: DataFrame, directory: DataFrame, city: DataFrame) -> DataFrame:
    """Enabled tour leg rows left-joined to the agency directory on the trimmed number ('' never
    matches) and to the city table on the agency id."""
    tours = tour_f.where(F.col("enabled") == 1).withColumn(
        "_iin_bin", F.nullif(trim_spaces(F.col("touragent_bin")), F.lit("")))
    d = directory.select(F.col("iin_bin").alias("_dir_bin"), "agent_rid", "company_name", "company_city",
                         "agent_dict4_id", "login_cabinet_flag")
    c = city.select(F.col("bindrid").alias("_city_key"), F.col("city").alias("_agent_city"))
    return (tours.join(d, F.col("_iin_bin") == F.col("_dir_bin"), "left")
            .join(c, F.col("_city_key") == F.col("agent_rid"), "left"))


AGENT_ISSUANCE_COLUMNS = (
    "qid", "tour_rid", "tourcode_number", "created_dt", "created_date", "month_start", "year",
    "month_num", "month_ru", "iin_bin", "company_name", "city", "company_name_label", "city_label",
    "from_cabinet_flag", "from_cabinet_label", "agent_dict4_id", "cabinet_url", "cabinet_link_text",
    "login_cabinet_flag", "login_cabinet_label", "issued_cnt")


def agent_issuance_of(tour_f: DataFrame, directory: DataFrame, city: DataFrame,
                      base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    rows = _issuing_agents(tour_f, directory, city)
    city_value = F.coalesce(F.col("_agent_city"), F.col("company_city"))
    from_cabinet = F.coalesce(F.col("from_cabinet"), F.lit(0))
    url = F.concat(F.lit(base_url.rstrip("/") + "/agent/"), F.col("agent_dict4_id").cast("string"), F.lit("/home"))
    login = F.col("login_cabinet_flag")
    return rows.select(
        "qid", F.col("rid").alias("tour_rid"), F.col("number").alias("tourcode_number"),
        F.col("created").cast("timestamp").alias("created_dt"), F.col("created").alias("created_date"),
        F.trunc("created", "month").alias("month_start"), F.year("created").alias("year"),
        F.month("created").alias("month_num"), L.month_name_ru_or_december(F.col("created")).alias("month_ru"),
        F.col("_iin_bin").alias("iin_bin"), "company_name", city_value.alias("city"),
        F.coalesce(F.col("company_name"), F.lit(L.NO_DATA)).alias("company_name_label"),
        F.coalesce(city_value, F.lit(L.NO_DATA)).alias("city_label"),
        from_cabinet.alias("from_cabinet_flag"),
        F.when(from_cabinet == 1, F.lit(L.MANUAL_ENTRY)).otherwise(F.lit(L.CABINET)).alias("from_cabinet_label"),
        "agent_dict4_id", url.alias("cabinet_url"),
        F.when(F.col("agent_dict4_id").isNotNull(), F.lit(L.CABINET)).otherwise(F.lit(L.NO_LINK)).alias("cabinet_link_text"),
        login.alias("login_cabinet_flag"),
        F.when(login == 1, F.lit(L.YES)).when(login == 0, F.lit(L.NO)).otherwise(F.lit(L.NO_DATA)).alias("login_cabinet_label"),
        F.lit(1).alias("issued_cnt"))


def agent_issuance(reg: Registry, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return agent_issuance_of(flats.tour_flat(reg), flats.agent_directory(reg, True), flats.agent_city(reg), base_url)


def with_confirmed(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a pseudo-random 0/1 ``confirmed`` placeholder, a hash of ``seed`` and the row's values,
    so reruns with the same seed and data agree. It is not a measurement."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("confirmed", F.pmod(h, F.lit(2)).cast("int"))


def agent_issuance_confirmed(reg: Registry, base_url: str = DEFAULT_BASE_URL, seed: int = 0) -> DataFrame:
    return with_confirmed(agent_issuance(reg, base_url), seed)


def agent_city_tours_of(tour_f: DataFrame, directory: DataFrame, city: DataFrame) -> DataFrame:
    rows = _issuing_agents(tour_f, directory, city)
    city_value = F.coalesce(F.col("_agent_city"), F.col("company_city"))
    return rows.select(
        _label_or(F.col("touragent_bin"), L.UNKNOWN_BIN).alias("bin"),
        F.when(F.col("company_name").isNull() | (F.col("company_name") == ""), F.lit(L.UNKNOWN_ORGS))
        .otherwise(F.col("company_name")).alias("orgname"),
        _label_or(city_value, L.UNKNOWN_CITY).alias("city"),
        "qid", *_created_parts())


def agent_city_tours(reg: Registry) -> DataFrame:
    return agent_city_tours_of(flats.tour_flat(reg), flats.agent_directory(reg, False), flats.agent_city(reg))


# ------------------------------------------------------------------ monthly roll-ups

def agent_monthly_issuance_of(issuance: DataFrame) -> DataFrame:
    """Issued rows, bookings and tours per month and agency. A tour has one booking id, so tours are counted per
    booking first; two distinct counts side by side would copy every row."""
    keys = ["month_start", "iin_bin", "company_name_label", "city_label"]
    per_booking = issuance.groupBy(*keys, "qid").agg(
        F.sum("issued_cnt").alias("issued"), F.count_distinct("tour_rid").alias("tours"))
    return per_booking.groupBy(*keys).agg(
        F.sum("issued").cast("bigint").alias("issued_rows"),
        F.count("qid").alias("distinct_qid"),
        F.sum("tours").alias("distinct_tours"))


def operator_monthly_bookings_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year", "month", "orgname").agg(
        F.count_distinct("qid").alias("bookings"), F.count("*").alias("rows"))


def country_monthly_departures_of(dest: DataFrame) -> DataFrame:
    return dest.groupBy("year", "month", "country").agg(
        F.count_distinct("qid").alias("bookings"), F.count_distinct("orgname").alias("operators"))


def operator_agent_matrix_of(booked: DataFrame, directory: DataFrame) -> DataFrame:
    """Per creation month, operator and issuing agency: distinct bookings, booking entries and
    the amount they booked, for comparing how much each operator sells through each agency.

    ``booked`` are the booked tours (one row per entry and tour leg) with the entry's ``d32_money``
    and the tour's ``touragent_bin``, which is trimmed, '' as NULL. Legs are folded per entry first,
    so an entry's amount counts once in each group it falls in. The agency name is the smallest name
    the directory holds for the number (a short list, one row per agency); unknown numbers read
    'Нет данных'.
    """
    rows = booked.select(
        F.trunc("created", "month").alias("month_start"), "orgname",
        F.nullif(trim_spaces(F.col("touragent_bin")), F.lit("")).alias("iin_bin"),
        "entry_rid", "qid", F.col("d32_money").alias("money"))
    keys = ["month_start", "orgname", "iin_bin"]
    per_entry = rows.groupBy(*keys, "entry_rid").agg(F.max("qid").alias("qid"), F.max("money").alias("money"))
    counts = per_entry.groupBy(*keys).agg(
        F.count_distinct("qid").alias("bookings"), F.count(F.lit(1)).alias("entries"),
        F.sum("money").alias("sold_amount"))
    names = directory.groupBy(F.col("iin_bin").alias("_dir_bin")).agg(F.min("company_name").alias("_agency"))
    return (counts.join(names, F.col("iin_bin") == F.col("_dir_bin"), "left")
            .select(*keys, F.coalesce(F.col("_agency"), F.lit(L.NO_DATA)).alias("agency_name"),
                    "bookings", "entries", "sold_amount"))


def operator_agent_matrix(reg: Registry) -> DataFrame:
    booked = flats.booked_tours_of(flats.org_flat(reg), flats.ledger_flat(reg), flats.tour_flat(reg),
                                   entry_columns=["d32_money"], tour_columns=["touragent_bin"])
    return operator_agent_matrix_of(booked, flats.agent_directory(reg, True))
