"""The report of travellers abroad over a range of days, and estimated daily presence, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_same_bag, spark_bag
from tourwise.plans import marts

DAY = dt.timedelta(days=1)
TOURS = ("enabled INT, qid BIGINT, tid BIGINT, airport_end STRING, date_start DATE, date_end DATE, "
         "country1_id BIGINT, country2_id BIGINT, country3_id BIGINT, country4_id BIGINT, country5_id BIGINT, country6_id BIGINT")


@pytest.fixture(scope="module")
def trips():
    """Random trips around new year: few bookings, so that their trips repeat, touch and overlap."""
    rng = random.Random(11)
    rows = []
    for _ in range(250):
        start = dt.date(2024, 11, 20) + rng.randint(0, 70) * DAY
        rows.append((rng.randint(1, 60), rng.choice([1, 2, 3]), rng.choice(["ALA", None]), start,
                     start + rng.choice([0, 1, 2, 5, 9, 40]) * DAY, rng.choice([5, 6])))
    # A group whose only trip lies outside the range still appears, with zeros.
    return [*rows, (99, 1, None, dt.date(2020, 1, 1), dt.date(2020, 1, 3), 7)]


@pytest.fixture(scope="module")
def tables(spark, trips):
    tours = spark.createDataFrame([(1, q, t, a, s, e, c, c, 0, None, 0, 0) for q, t, a, s, e, c in trips], TOURS)
    countries = spark.createDataFrame([(c, 1, f"C{c}", None, None) for c in (5, 6, 7)],
                                      "rid BIGINT, enabled INT, country_code STRING, country STRING, countryen STRING")
    return tours, countries


def month_of(day):
    return day.year * 12 + day.month


def test_history_equals_a_report_for_each_day(spark, trips, tables):
    # Two operators share a name and one has none.
    names = {1: "A", 2: "A", 3: None}
    first, last = dt.date(2024, 12, 10), dt.date(2025, 2, 3)
    expected = Counter()
    for n in range((last - first).days + 1):
        day = first + n * DAY
        groups = defaultdict(lambda: [set() for _ in range(6)])
        for booking, operator, _, start, end, country in trips:
            holds = (month_of(start) == month_of(day) - 1, month_of(start) == month_of(day) and start <= day,
                     start <= day < end, end == day, end == day + DAY, end == day + 2 * DAY)
            for bookings, held in zip(groups[names[operator], country], holds, strict=True):
                bookings.update([booking] if held else [])
        expected.update((day, *key, *map(len, sets)) for key, sets in groups.items())
    orgs = spark.createDataFrame(list(names.items()), "d4_rid BIGINT, d3_orgname STRING")
    got = marts.travellers_abroad_history_of(tables[0], orgs, tables[1], first, last)
    assert_same_bag(spark_bag(got), expected)


def test_estimates_of_small_groups_are_exact(spark, trips, tables):
    airports = spark.createDataFrame([("ALA", 1, "Алматы", "Almaty")],
                                     "iata STRING, enabled INT, airport STRING, airport_en STRING")
    groups = defaultdict(lambda: (set(), set(), set()))
    for booking, operator, airport, start, end, country in trips:
        for n in range((end - start).days + 1):
            present, arrived, departing = groups[start + n * DAY, country, airport or "", operator]
            present.add(booking)
            arrived.update([booking] if n == 0 else [])
            departing.update([booking] if start + n * DAY == end else [])
    got = marts.daily_presence_approx_of(*tables, airports).drop("airport_ru", "airport_en")
    assert_same_bag(spark_bag(got), Counter((*key, *map(len, sets)) for key, sets in groups.items()))
