"""The three flats and the relations the marts share.

* ``org_flat``    organisations with their registry profiles (``d3_*`` then ``d4_*``)
* ``ledger_flat`` accounts with their ledger entries (``d31_*`` then ``d32_*``)
* ``tour_flat``   tours with their flight legs, one row per leg (``sub_*`` for the leg)

Each flat is a parent left-joined to its children over current state, written with the skew-safe
join: one account holds about a tenth of all ledger entries and one operator about 15% of tours.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourwise import schemas
from tourwise.functions.labels import NO_DATA
from tourwise.functions.text import trimmed_or_null
from tourwise.operators.relational import arg_max, left_join_children, prefixed
from tourwise.plans.model import Registry

EPOCH_DATE = dt.date(1970, 1, 1)
# Date columns whose missing value reads as 1970-01-01 in the organisation flat.
ORG_FLAT_FILLED_DATES: tuple[str, ...] = ("d3_orgdate", "d4_guarantee_date", "d4_hajj")


def fill_missing_dates(df: DataFrame, cols: tuple[str, ...], fill: dt.date = EPOCH_DATE) -> DataFrame:
    """NULL becomes ``fill`` in the named date columns."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("date"), F.lit(fill)) for c in cols})


def org_flat_of(orgs: DataFrame, profiles: DataFrame) -> DataFrame:
    d3 = prefixed(orgs.select(*schemas.columns("orgs")), "d3_")
    d4 = prefixed(profiles.select(*schemas.columns("org_profiles")), "d4_")
    # An organisation has one or two profiles, so that no key is hot.
    flat = d3.join(d4, F.col("d3_rid") == F.col("d4_bindrid"), "left")
    return fill_missing_dates(flat, ORG_FLAT_FILLED_DATES).select(*d3.columns, *d4.columns)


def ledger_flat_of(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    d31 = prefixed(accounts.select(*schemas.columns("accounts")), "d31_")
    d32 = prefixed(ledger.select(*schemas.columns("ledger")), "d32_")
    return left_join_children(d31, d32, "d31_rid", "d32_bindrid").select(*d31.columns, *d32.columns)


def tour_flat_of(tours: DataFrame, legs: DataFrame) -> DataFrame:
    parent = tours.select(*schemas.columns("tours"))
    sub = prefixed(legs.select(*schemas.columns("tour_legs")), "sub_", keep_prefixed=True)
    # A tour has a few legs, so that no key is hot.
    flat = parent.join(sub, F.col("rid") == F.col("sub_bindrid"), "left")
    # A tour without legs reads as leg 0.
    flat = flat.withColumn("sub_rid", F.coalesce(F.col("sub_rid"), F.lit(0).cast("bigint")))
    return flat.select(*parent.columns, *sub.columns)


def org_flat(reg: Registry) -> DataFrame:
    return reg.memo("org_flat", lambda: org_flat_of(reg.state("orgs"), reg.state("org_profiles")))


def ledger_flat(reg: Registry) -> DataFrame:
    return reg.memo("ledger_flat", lambda: ledger_flat_of(reg.state("accounts"), reg.state("ledger")))


def tour_flat(reg: Registry) -> DataFrame:
    return reg.memo("tour_flat", lambda: tour_flat_of(reg.state("tours"), reg.state("tour_legs")))


# ------------------------------------------------------------------ shared relations

BOOKED_TOURS_COLUMNS: tuple[str, ...] = (
    "org_rid", "orgname", "operator_id", "note", "allow_auto_tour", "list", "entry_rid", "qid",
    "rid", "number", "country1_id", "date_start", "date_end", "airlines", "airport_start",
    "airport_end", "passport", "from_cabinet", "created", "sub_rid", "sub_date_start",
    "sub_date_end", "sub_airlines", "sub_airport",
)
_TOUR_PART = BOOKED_TOURS_COLUMNS[8:]


def booking_entries(org_f: DataFrame, ledger_f: DataFrame, *more: str) -> DataFrame:
    """Enabled booking entries (mode 0, booking id > 0) of operators' accounts, with the
    operator's organisation and ``more`` columns of the ledger flat."""
    entries = (ledger_f.where((F.col("d32_enabled") == 1) & (F.col("d32_mode") == 0) & (F.col("d32_qid") > 0))
               .select("d31_operatorid", F.col("d32_rid").alias("entry_rid"), F.col("d32_qid").alias("entry_qid"), *more))
    operators = org_f.where(F.col("d4_rid").isNotNull()).select(
        F.col("d3_rid").alias("org_rid"), F.col("d3_orgname").alias("orgname"),
        F.col("d4_rid").alias("operator_id"), F.col("d4_description").alias("note"),
        F.col("d4_allow_auto_tour").alias("allow_auto_tour"), F.col("d4_list").alias("list"))
    # The operator key is skewed (one operator books a large share); this is an inner join, so
    # adaptive execution splits the hot partition.
    return entries.join(operators, F.col("d31_operatorid") == F.col("operator_id"), "inner")


def booked_tours_of(org_f: DataFrame, ledger_f: DataFrame, tour_f: DataFrame,
                    keep_unmatched: bool = False, entry_columns: Sequence[str] = (),
                    tour_columns: Sequence[str] = ()) -> DataFrame:
    """Booking entries matched to the operator's tour with the same booking id: one row per
    entry and tour leg, never deduplicated.

    The tour join is on (operator, booking id), a near-unique key, so it does not skew. With
    ``keep_unmatched`` entries without a tour stay (tour columns NULL) and the creation-year
    filter is not applied. ``entry_columns`` of the ledger flat and ``tour_columns`` of the tour
    flat follow the usual ones.
    """
    entries = booking_entries(org_f, ledger_f, *entry_columns)
    tours = tour_f.select(*[c for c in _TOUR_PART if c != "qid"], *tour_columns, "tid", F.col("qid").alias("tour_qid"))
    if not keep_unmatched:
        tours = tours.where(F.col("created").isNotNull() & (F.year("created") != 1970))
    cond = (F.col("tid") == F.col("d31_operatorid")) & (F.col("tour_qid") == F.col("entry_qid"))
    joined = entries.join(tours, cond, "left" if keep_unmatched else "inner")
    return joined.select(
        "org_rid", "orgname", "operator_id", "note", "allow_auto_tour", "list", "entry_rid",
        F.col("tour_qid").alias("qid"), *[c for c in _TOUR_PART], *entry_columns, *tour_columns)


def booked_tours(reg: Registry) -> DataFrame:
    return reg.memo("booked_tours", lambda: booked_tours_of(org_flat(reg), ledger_flat(reg), tour_flat(reg)))


def operator_names_of(org_f: DataFrame, name_column: str = "d3_orgname") -> DataFrame:
    """Enabled operator profiles (``is_agent`` 0 or NULL) named by ``name_column``.

    A profile belongs to one organisation, so the flat holds one row per profile id and the
    name of the latest profile version is simply that row's; NULL reads as 'Нет данных'.
    """
    ops = org_f.where((F.col("d4_enabled") == 1) & (F.coalesce(F.col("d4_is_agent"), F.lit(0)) == 0)
                      & F.col("d4_rid").isNotNull())
    return ops.select(F.col("d4_rid").alias("operator_id"),
                      F.coalesce(F.col(name_column), F.lit(NO_DATA)).alias("operator_name"))


def operator_names(reg: Registry) -> DataFrame:
    return reg.memo("operator_names", lambda: operator_names_of(org_flat(reg)))


def agent_directory_of(org_f: DataFrame, agents_only: bool = True) -> DataFrame:
    """One row per enabled organisation with a business number: trimmed name, town and site,
    the newest profile id and the newest known cabinet login status."""
    rows = org_f.where((F.col("d3_enabled") == 1) & (F.trim("d3_bin") != ""))
    if agents_only:
        rows = rows.where(F.coalesce(F.col("d4_is_agent"), F.lit(1)) == 1)
    order = F.struct(F.coalesce(F.col("d4_changed"), F.col("d3_changed")), F.col("d4_rid"))
    return rows.groupBy(F.col("d3_rid").alias("agent_rid")).agg(
        F.first(F.trim("d3_bin")).alias("iin_bin"),
        F.first(trimmed_or_null(F.col("d3_orgname"))).alias("company_name"),
        F.first(trimmed_or_null(F.col("d3_town"))).alias("company_city"),
        F.first(trimmed_or_null(F.col("d3_site"))).alias("site"),
        F.max_by(F.col("d4_rid"), order).alias("agent_dict4_id"),
        arg_max(F.col("d4_status"), order).alias("login_cabinet_flag"),
    )


def agent_directory(reg: Registry, agents_only: bool = True) -> DataFrame:
    return reg.memo(f"agent_directory:{agents_only}", lambda: agent_directory_of(org_flat(reg), agents_only))


def agent_city_of(towns: DataFrame) -> DataFrame:
    """Per town group key (``bindrid``) of enabled towns: the newest non-blank trimmed name."""
    t = towns.where((F.col("enabled") == 1) & F.col("bindrid").isNotNull())
    return t.groupBy("bindrid").agg(
        arg_max(trimmed_or_null(F.col("town")), F.col("changed"), F.col("rid")).alias("city"))


def agent_city(reg: Registry) -> DataFrame:
    return reg.memo("agent_city", lambda: agent_city_of(reg.table("towns")))


def departure_geography_of(airports: DataFrame, towns: DataFrame, regions: DataFrame,
                           countries: DataFrame) -> DataFrame:
    """Every airport resolved through town and region to its country; enabled is ignored and a
    missing link gives NULL from there on."""
    a = airports.select(F.col("rid").alias("airport_rid"), "iata", "airport", "airport_en",
                        F.col("bindrid").alias("town_rid"))
    t = towns.select(F.col("rid").alias("_t_rid"), F.col("town").alias("city"), F.col("bindrid").alias("region_rid"))
    r = regions.select(F.col("rid").alias("_r_rid"), F.col("bindrid").alias("country_rid"))
    c = countries.select(F.col("rid").alias("_c_rid"), "country", "countryen")
    return (a.join(t, F.col("town_rid") == F.col("_t_rid"), "left")
            .join(r, F.col("region_rid") == F.col("_r_rid"), "left")
            .join(c, F.col("country_rid") == F.col("_c_rid"), "left")
            .select("airport_rid", "iata", "airport", "airport_en", "town_rid", "city",
                    "region_rid", "country_rid", "country", "countryen"))


def departure_geography(reg: Registry) -> DataFrame:
    return reg.memo("departure_geography", lambda: departure_geography_of(
        reg.dim("airports"), reg.dim("towns"), reg.dim("regions"), reg.dim("countries")))
