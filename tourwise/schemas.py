"""Column layouts of the source tables, in their stored order.

Writes bind by name, but several outputs promise a column order, so the layouts are declared here
once as DDL strings and turned into ``StructType``s.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_ENTITY = "rid BIGINT, changed TIMESTAMP, user STRING, enabled INT"

DDL: dict[str, str] = {
    "orgs": _ENTITY + ", orgname STRING, orgtype STRING, orgdate DATE, country STRING, "
    "town STRING, address STRING, address2 STRING, phone STRING, email STRING, site STRING, "
    "bankinfo STRING, member INT, iik STRING, bik STRING, bin STRING, kbe STRING",
    "org_profiles": _ENTITY + ", bindrid BIGINT, commission DECIMAL(18,2), guarantee STRING, "
    "guarantee_num STRING, guarantee_date DATE, chieffname STRING, agreement STRING, "
    "created DATE, status INT, about STRING, tourfirmname STRING, filials STRING, "
    "licence STRING, founders STRING, insurance STRING, offices STRING, cellphone STRING, "
    "bad_past_tour INT, create_past_tour INT, no_create_tour INT, allow_auto_tour INT, "
    "list INT, is_agent INT, remarks STRING, auto_bad_tour INT, hajj DATE, description STRING",
    "accounts": _ENTITY + ", name STRING, type INT, currency STRING, operatorid BIGINT, "
    "bik STRING, bank STRING, about STRING, filialid BIGINT, balance DECIMAL(18,2), "
    "transactions BIGINT, bin STRING",
    "ledger": _ENTITY + ", bindrid BIGINT, money DECIMAL(18,2), mode INT, qid BIGINT, "
    "docid BIGINT, doctemplateid BIGINT, userid BIGINT, datetime TIMESTAMP, "
    "first_datetime TIMESTAMP, msg STRING",
    "tours": "rid BIGINT, number STRING, country1_id BIGINT, country2_id BIGINT, "
    "country3_id BIGINT, country4_id BIGINT, country5_id BIGINT, country6_id BIGINT, "
    "currency STRING, date_start DATE, date_end DATE, touragent_bin STRING, "
    "airport_start STRING, airport_end STRING, flight_start STRING, flight_end STRING, "
    "airlines STRING, from_cabinet INT, passport STRING, tid BIGINT, qid BIGINT, "
    "created DATE, changed TIMESTAMP, user STRING, enabled INT",
    "tour_legs": "rid BIGINT, bindrid BIGINT, sub_date_start DATE, sub_date_end DATE, "
    "sub_airport STRING, sub_airlines STRING, sub_flight STRING, changed TIMESTAMP, "
    "user STRING, enabled INT",
    "countries": _ENTITY + ", country STRING, countryen STRING, country_code STRING",
    "regions": _ENTITY + ", bindrid BIGINT, region STRING",
    "towns": _ENTITY + ", bindrid BIGINT, town STRING",
    "airports": _ENTITY + ", bindrid BIGINT, iata STRING, airport STRING, airport_en STRING",
    "load_marks": "table_name STRING, last_changed TIMESTAMP, updated_at TIMESTAMP",
    "tour_extract": "rid BIGINT, changed STRING, user STRING, enabled INT, number BINARY, "
    "qid BIGINT, tid BIGINT, date_start STRING, date_end STRING, created STRING, "
    "touragent_bin STRING",
}

# Append-only change logs: every stored row version carries the number of the load that wrote it.
CHANGE_LOGS: tuple[str, ...] = ("orgs", "org_profiles", "accounts", "ledger", "tours", "tour_legs")
# Geography is copied whole on every run.
GEOGRAPHY: tuple[str, ...] = ("countries", "regions", "towns", "airports")
LOAD_ID = "load_id"


_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType(),
    "TIMESTAMP": TimestampType(), "BINARY": BinaryType(), "DECIMAL(18,2)": DecimalType(18, 2),
}


def _fields(ddl: str) -> list[tuple[str, str]]:
    """``name TYPE`` pairs of a layout string (types as in :data:`_TYPES`)."""
    pairs = []
    for item in ddl.replace("DECIMAL(18,2)", "DECIMAL(18;2)").split(","):
        name, type_name = item.split()
        pairs.append((name, type_name.replace(";", ",")))
    return pairs


def schema(name: str, with_load_id: bool = False) -> StructType:
    """The ``StructType`` of a source table; change logs optionally with ``load_id``."""
    fields = [StructField(n, _TYPES[t], n != "rid" or name == "load_marks") for n, t in _fields(DDL[name])]
    if with_load_id:
        fields.append(StructField(LOAD_ID, LongType(), True))
    return StructType(fields)


def columns(name: str, with_load_id: bool = False) -> list[str]:
    names = [n for n, _ in _fields(DDL[name])]
    return names + [LOAD_ID] if with_load_id else names
