"""Repair, strict validation and classification of dirty date and time text, case by case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tourwise.functions import temporal
from tourwise.functions.text import decode_utf8_lenient

D = dt.date(2024, 1, 5)


def ts(*parts):
    return dt.datetime(*parts)


# input, repaired date, repaired timestamp, timestamp without date fallback,
# strict date ok, strict timestamp ok, class as date column, class as timestamp column
CASES = [
    ("2024-01-05", D, ts(2024, 1, 5), None, True, False, "ok", "parse_fail"),
    ("05.01.2024", D, ts(2024, 1, 5), None, False, False, "ok", "parse_fail"),
    ("2024-1-5", D, ts(2024, 1, 5), None, True, False, "ok", "parse_fail"),
    ("2024-01-05 10:20:30", D, ts(2024, 1, 5, 10, 20, 30), ts(2024, 1, 5, 10, 20, 30), False, True, "ok", "ok"),
    ("\t2024-01-05  10:20:30\n", D, ts(2024, 1, 5, 10, 20, 30), ts(2024, 1, 5, 10, 20, 30), False, True, "ok", "ok"),
    ("2024-01-05T10:20:30.5", D, ts(2024, 1, 5, 10, 20, 30, 500000), ts(2024, 1, 5, 10, 20, 30, 500000),
     False, True, "ok", "ok"),
    ("2024-1-5T1:2:3", D, ts(2024, 1, 5, 1, 2, 3), ts(2024, 1, 5, 1, 2, 3), False, True, "parse_fail", "ok"),
    ("2024-01-05 10:20:30.123456789", D, ts(2024, 1, 5, 10, 20, 30, 123456), ts(2024, 1, 5, 10, 20, 30, 123456),
     False, False, "ok", "ok"),
    ("2024-01-05 10:20:30.123456+05:00", D, ts(2024, 1, 5, 10, 20, 30, 123456), ts(2024, 1, 5, 10, 20, 30, 123456),
     False, False, "ok", "ok"),
    ("2024-01-05T10:20:30Z", D, ts(2024, 1, 5), None, False, False, "ok", "parse_fail"),
    ("2024-01-05 10:20", D, ts(2024, 1, 5), None, False, False, "ok", "parse_fail"),
    ("2024-01-05 24:00:00", D, ts(2024, 1, 5), None, False, False, "ok", "parse_fail"),
    ("05.01.2024 10:20:30", D, ts(2024, 1, 5), None, False, False, "ok", "parse_fail"),
    ("2024-001-5", None, None, None, False, False, "parse_fail", "parse_fail"),
    ("005.1.2024", None, None, None, False, False, "parse_fail", "parse_fail"),
    ("2024-1-5 010:20:30", None, None, None, False, False, "parse_fail", "parse_fail"),
    ("0000-00-00", None, None, None, False, False, "zero", "zero"),
    ("0000-00-00 00:00:00", None, None, None, False, False, "zero", "zero"),
    ("0000-00-00T00:00:00", None, None, None, False, False, "parse_fail", "zero"),
    ("0000-01-01", None, None, None, False, False, "parse_fail", "parse_fail"),
    ("2024-02-30", None, None, None, False, False, "parse_fail", "parse_fail"),
    ("2024", None, None, None, False, False, "parse_fail", "parse_fail"),
    ("  ", None, None, None, True, True, None, None),
    (None, None, None, None, True, True, None, None),
]


@pytest.fixture(scope="module")
def results(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i INT, s STRING")
    _, bad_date = temporal.strict_date(F.col("s"))
    _, bad_ts = temporal.strict_timestamp(F.col("s"))
    out = df.select(
        "i", temporal.repair_date(F.col("s")).alias("d"), temporal.repair_timestamp(F.col("s")).alias("t"),
        temporal.repair_timestamp(F.col("s"), date_fallback=False).alias("t2"),
        (~bad_date).alias("strict_d"), (~bad_ts).alias("strict_t"),
        temporal.classify_temporal_text(F.col("s"), "date").alias("q_d"),
        temporal.classify_temporal_text(F.col("s"), "timestamp").alias("q_t"),
    ).orderBy("i").collect()
    return {r["i"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_case(results, i):
    text, d, t, t2, strict_d, strict_t, q_d, q_t = CASES[i]
    r = results[i]
    assert r["d"] == d
    assert r["t"] == t
    assert r["t2"] == t2
    assert r["strict_d"] == strict_d
    assert r["strict_t"] == strict_t
    assert r["q_d"] == q_d
    assert r["q_t"] == q_t


def test_epoch_seconds_truncates(spark):
    df = spark.createDataFrame([("1970-01-01 00:00:01.9",)], "s STRING")
    row = df.select(temporal.epoch_seconds(temporal.repair_timestamp(F.col("s"))).alias("e")).first()
    assert row["e"] == 1


def test_decode_drops_only_invalid_bytes(spark):
    # Byte strings made up for the test: invalid bytes, a genuine U+FFFD, Cyrillic, a truncated sequence.
    cases = [
        (bytes.fromhex("61FF62"), "ab"),
        ("ок".encode(), "ок"),
        (bytes.fromhex("EFBFBD") + b"x" + bytes.fromhex("C3"), "�x"),
        (bytes.fromhex("E282") + b"A" + "қ".encode(), "Aқ"),
        (bytes.fromhex("ED A0 80".replace(" ", "")) + b"z", "z"),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i INT, b BINARY")
    got = {r["i"]: r["s"] for r in df.select("i", decode_utf8_lenient(F.col("b")).alias("s")).collect()}
    for i, (raw, expected) in enumerate(cases):
        assert got[i] == expected
        if raw is not None:
            assert got[i] == raw.decode("utf-8", errors="ignore")


def test_local_time_follows_zone_rules(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10, 12, 0),), (dt.datetime(2024, 6, 10, 12, 0),)], "t TIMESTAMP")
    got = [r[0] for r in df.select(temporal.in_zone(F.col("t"), "Asia/Almaty")).collect()]
    assert got == [dt.datetime(2024, 1, 10, 18, 0), dt.datetime(2024, 6, 10, 17, 0)]
