"""Edge cases of the flats and marts on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, spark_bag
from tourwise import schemas
from tourwise.operators.current_state import current_state
from tourwise.operators.relational import explode_slots, left_join_children
from tourwise.plans import flats, marts

D = dt.date


def rows_for(spark, table, rows):
    """Rows given as dicts; unspecified columns are NULL."""
    names = schemas.columns(table)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.schema(table))


def test_current_state_ignores_late_rows_and_copies(spark):
    t = dt.datetime
    log = spark.createDataFrame([
        (1, t(2024, 1, 2), 10), (1, t(2024, 1, 1), 11),   # late row: loaded after a newer version
        (2, t(2024, 1, 3), 12), (2, t(2024, 1, 3), 12),   # exact copies
        (3, t(2024, 1, 3), 12), (3, t(2024, 1, 3), 13),   # overlap re-read: newer load wins the tie
    ], "rid BIGINT, changed TIMESTAMP, load_id BIGINT")
    got = sorted(tuple(r) for r in current_state(log).collect())
    assert got == [(1, t(2024, 1, 2), 10), (2, t(2024, 1, 3), 12), (3, t(2024, 1, 3), 13)]


def test_skew_safe_left_join_equals_left_join(spark):
    rng = random.Random(7)
    parents = spark.createDataFrame([(i, f"p{i}") for i in range(50)], "pid BIGINT, pname STRING")
    # One hot parent holds a third of the children; some children point at no parent or NULL.
    kids = [(k, 0 if k % 3 == 0 else rng.choice([None, 99, *range(1, 50)])) for k in range(300)]
    children = spark.createDataFrame(kids, "cid BIGINT, parent BIGINT")
    safe = left_join_children(parents, children, "pid", "parent")
    plain = parents.join(children, F.col("pid") == F.col("parent"), "left")
    assert_same_bag(spark_bag(safe), spark_bag(plain))


def test_slots_keep_repeats_and_drop_zero_and_null(spark):
    df = spark.createDataFrame([(1, 5, 0, None, 5, 7, 0), (2, 0, None, 0, 0, 0, None)],
                               "rid BIGINT, c1 BIGINT, c2 BIGINT, c3 BIGINT, c4 BIGINT, c5 BIGINT, c6 BIGINT")
    got = sorted((r["rid"], r["country"]) for r in explode_slots(df, [f"c{i}" for i in range(1, 7)], "country").collect())
    assert got == [(1, 5), (1, 5), (1, 7)]


def test_tour_without_legs_and_org_without_profile(spark):
    tours = rows_for(spark, "tours", [{"rid": 1, "changed": dt.datetime(2024, 1, 1)}])
    legs = rows_for(spark, "tour_legs", [{"rid": 9, "bindrid": 2, "changed": dt.datetime(2024, 1, 1)}])
    tf = flats.tour_flat_of(tours, legs).collect()
    assert len(tf) == 1 and tf[0]["sub_rid"] == 0 and tf[0]["sub_bindrid"] is None
    orgs = rows_for(spark, "orgs", [{"rid": 1, "changed": dt.datetime(2024, 1, 1)}])
    profiles = rows_for(spark, "org_profiles", [])
    of = flats.org_flat_of(orgs, profiles).collect()
    assert len(of) == 1
    assert of[0]["d4_hajj"] == D(1970, 1, 1) and of[0]["d3_orgdate"] == D(1970, 1, 1)
    assert of[0]["d4_created"] is None and of[0]["d4_rid"] is None


def _presence(spark, trips):
    df = spark.createDataFrame(trips, "country_id BIGINT, airport_iata STRING, touroperator_id BIGINT, qid BIGINT, "
                                      "date_start DATE, date_end DATE")
    return {(r["as_of_date"].day, r["qid"] if "qid" in r else None): r for r in marts.presence_counts(df).collect()}


def test_presence_of_one_trip_and_same_day_trip(spark):
    one = [(5, "ALA", 1, 100, D(2024, 3, 1), D(2024, 3, 3))]
    got = marts.presence_counts(spark.createDataFrame(
        one, "country_id BIGINT, airport_iata STRING, touroperator_id BIGINT, qid BIGINT, date_start DATE, date_end DATE"))
    counts = {r["as_of_date"].day: (r["arrived_cnt"], r["departing_cnt"], r["in_country_cnt"]) for r in got.collect()}
    assert counts == {1: (1, 0, 1), 2: (0, 0, 1), 3: (0, 1, 1)}
    two = one + [(5, "ALA", 1, 101, D(2024, 3, 2), D(2024, 3, 2))]
    got = marts.presence_counts(spark.createDataFrame(
        two, "country_id BIGINT, airport_iata STRING, touroperator_id BIGINT, qid BIGINT, date_start DATE, date_end DATE"))
    counts = {r["as_of_date"].day: (r["arrived_cnt"], r["departing_cnt"], r["in_country_cnt"]) for r in got.collect()}
    assert counts[2] == (1, 1, 2)


def test_presence_counts_a_booking_once_across_overlapping_tours(spark):
    # Two tours of one booking in the same group, overlapping; a third tour of it elsewhere.
    trips = [(5, "ALA", 1, 100, D(2024, 3, 1), D(2024, 3, 4)), (5, "ALA", 1, 100, D(2024, 3, 3), D(2024, 3, 6)),
             (5, "ALA", 1, 100, D(2024, 3, 1), D(2024, 3, 4)), (6, "ALA", 1, 100, D(2024, 3, 2), D(2024, 3, 2))]
    df = spark.createDataFrame(trips, "country_id BIGINT, airport_iata STRING, touroperator_id BIGINT, qid BIGINT, "
                                      "date_start DATE, date_end DATE")
    got = {(r["country_id"], r["as_of_date"].day): (r["arrived_cnt"], r["departing_cnt"], r["in_country_cnt"])
           for r in marts.presence_counts(df).collect()}
    assert got == {(5, 1): (1, 0, 1), (5, 2): (0, 0, 1), (5, 3): (1, 0, 1), (5, 4): (0, 1, 1), (5, 5): (0, 0, 1),
                   (5, 6): (0, 1, 1), (6, 2): (1, 1, 1)}


def test_agent_tours_blank_numbers_multiply(spark):
    tours = rows_for(spark, "tours", [
        {"rid": 1, "qid": 10, "touragent_bin": "", "enabled": 1, "changed": dt.datetime(2024, 1, 1)},
        {"rid": 2, "qid": 11, "touragent_bin": " ", "enabled": 1, "changed": dt.datetime(2024, 1, 1)}])
    legs = rows_for(spark, "tour_legs", [])
    orgs = rows_for(spark, "orgs", [{"rid": 1, "bin": ""}, {"rid": 2, "bin": ""}])
    profiles = rows_for(spark, "org_profiles", [{"rid": 7, "bindrid": 1, "tourfirmname": " Firm "}])
    out = marts.agent_tours_of(flats.tour_flat_of(tours, legs), flats.org_flat_of(orgs, profiles))
    got = sorted((r["bin"], r["orgname"], r["qid"]) for r in out.collect())
    assert got == [("", "Неизвестные", 11), ("Неизвестный БИН", "Firm", 10), ("Неизвестный БИН", "Неизвестные", 10)]


def test_agent_tours_are_in_order_before_they_multiply(spark):
    tours = rows_for(spark, "tours", [{"rid": n, "qid": n or None, "touragent_bin": ("", "B", "C", None)[n % 4]} for n in range(40)])
    orgs = rows_for(spark, "orgs", [{"rid": n, "bin": "" if n < 12 else "B"} for n in range(15)])
    profiles = rows_for(spark, "org_profiles", [{"rid": n, "bindrid": n, "tourfirmname": f"Firm {n % 5}"} for n in range(13)])
    flat = flats.tour_flat_of(tours, rows_for(spark, "tour_legs", [])), flats.org_flat_of(orgs, profiles)
    out = marts.agent_tours_of(*flat, many=3)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort ")
    assert plan.index("Generate") < plan.index("Неизвестный БИН") < plan.index("Sort "), "labels and years aren't sorted along"
    assert "year(" not in plan[plan.index("Sort "):]
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 10 * 12 + 10 * 3 + 20
    assert [r[2] for r in rows] == sorted((r[2] for r in rows), key=lambda q: -(q or 0))
    assert_same_bag(Counter(rows), spark_bag(marts.agent_tours_of(*flat, many=100)))
    assert Counter(r[1] for r in rows if r[2] == 4) == {"Firm 0": 3, "Firm 1": 3, "Firm 2": 2, "Firm 3": 2, "Firm 4": 2}


def test_agent_directory_takes_older_status_when_newest_is_null(spark):
    orgs = rows_for(spark, "orgs", [{"rid": 1, "bin": " B1 ", "orgname": " Agency ", "enabled": 1,
                                     "changed": dt.datetime(2024, 1, 1)}])
    profiles = rows_for(spark, "org_profiles", [
        {"rid": 5, "bindrid": 1, "status": 1, "is_agent": 1, "changed": dt.datetime(2024, 1, 2)},
        {"rid": 6, "bindrid": 1, "status": None, "is_agent": 1, "changed": dt.datetime(2024, 1, 3)}])
    row = flats.agent_directory_of(flats.org_flat_of(orgs, profiles)).first()
    assert (row["iin_bin"], row["company_name"], row["agent_dict4_id"], row["login_cabinet_flag"]) == ("B1", "Agency", 6, 1)


def test_presence_counts_equal_brute_force_with_null_airports(spark):
    # Random bookings: repeated qids across tours, overlapping intervals, NULL arrival airports.
    rng = random.Random(7)
    trips = []
    for _ in range(300):
        start = D(2024, 3, 1) + dt.timedelta(days=rng.randint(0, 20))
        trips.append((rng.choice([5, 6]), rng.choice(["ALA", None]), rng.choice([0, 1]), rng.randint(1, 40),
                      start, start + dt.timedelta(days=rng.randint(0, 6))))
    expected: dict[tuple, list[set]] = {}
    for country, airport, operator, qid, start, end in trips:
        day = start
        while day <= end:
            arr, dep, present = expected.setdefault((day, country, airport, operator), [set(), set(), set()])
            present.add(qid)
            if day == start:
                arr.add(qid)
            if day == end:
                dep.add(qid)
            day += dt.timedelta(days=1)
    df = spark.createDataFrame(trips, "country_id BIGINT, airport_iata STRING, touroperator_id BIGINT, qid BIGINT, "
                                      "date_start DATE, date_end DATE")
    got = marts.presence_counts(df).select("as_of_date", "country_id", "airport_iata", "touroperator_id",
                                           "arrived_cnt", "departing_cnt", "in_country_cnt")
    assert_same_bag(spark_bag(got), Counter({(*key, len(a), len(d), len(p)): 1 for key, (a, d, p) in expected.items()}))


def test_operator_agent_matrix_counts_an_entry_once_across_legs(spark):
    from decimal import Decimal
    booked = spark.createDataFrame([
        # entry 1: one tour with two legs; entry 2: same booking, another tour of the same agency
        ("Op", 1, 10, D(2024, 3, 5), Decimal("5.00"), " 123 "), ("Op", 1, 10, D(2024, 3, 5), Decimal("5.00"), " 123 "),
        ("Op", 2, 10, D(2024, 3, 9), Decimal("7.50"), "123"),
        # entry 3: a tour whose agency number is blank
        ("Op", 3, 11, D(2024, 4, 1), Decimal("1.25"), " "),
    ], "orgname STRING, entry_rid BIGINT, qid BIGINT, created DATE, d32_money DECIMAL(18,2), touragent_bin STRING")
    directory = spark.createDataFrame([("123", "Beta"), ("123", "Alpha")], "iin_bin STRING, company_name STRING")
    got = {(r["month_start"].month, r["iin_bin"]): (r["agency_name"], r["bookings"], r["entries"], r["sold_amount"])
           for r in marts.operator_agent_matrix_of(booked, directory).collect()}
    assert got == {(3, "123"): ("Alpha", 1, 2, Decimal("12.50")), (4, None): ("Нет данных", 1, 1, Decimal("1.25"))}


def test_monthly_issuance_counts_bookings_and_tours_once(spark):
    rows = spark.createDataFrame([
        # booking 10 has two tours, the first with two legs; tour 103 has no booking id
        (D(2024, 3, 1), "123", 10, 100, 1), (D(2024, 3, 1), "123", 10, 100, 1), (D(2024, 3, 1), "123", 10, 101, 1),
        (D(2024, 3, 1), "123", 11, 102, 1), (D(2024, 3, 1), "123", None, 103, 1), (D(2024, 4, 1), None, None, 104, 1),
    ], "month_start DATE, iin_bin STRING, qid BIGINT, tour_rid BIGINT, issued_cnt INT").selectExpr("*", "'A' AS company_name_label", "'B' AS city_label")
    got = {r["iin_bin"]: (r["issued_rows"], r["distinct_qid"], r["distinct_tours"]) for r in marts.agent_monthly_issuance_of(rows).collect()}
    assert got == {"123": (5, 2, 4), None: (1, 0, 1)}
