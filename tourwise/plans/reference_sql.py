"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each constant is an independent, deliberately plain formulation over the source tables
registered as views under their own names: naive day-by-day expansion, ``count(DISTINCT …)``
and correlated logic where the jobs use sweeps, two-step counts and skew-safe joins. Tests
compare every job with its constant.
"""

from __future__ import annotations

from tourwise import schemas


def _current(table: str) -> str:
    return (f"{table}_cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY rid ORDER BY changed DESC, load_id DESC) AS _rn FROM {table}) WHERE _rn = 1)")


def _with(*tables: str, extra: str = "") -> str:
    ctes = [_current(t) for t in tables]
    if extra:
        ctes.append(extra)
    return "WITH " + ",\n".join(ctes) + "\n"


def _cols(table: str, alias: str, prefix: str, keep_prefixed: bool = False,
          fill_dates: tuple[str, ...] = ()) -> str:
    out = []
    for c in schemas.columns(table):
        name = c if keep_prefixed and c.startswith(prefix) else prefix + c
        expr = f'{alias}."{c}"'
        if name in fill_dates:
            expr = f"coalesce({expr}, DATE '1970-01-01')"
        out.append(f'{expr} AS "{name}"')
    return ", ".join(out)


ORG_FLAT_CTE = ("org_flat AS (SELECT " + _cols("orgs", "o", "d3_", fill_dates=("d3_orgdate",)) + ", "
                + _cols("org_profiles", "p", "d4_", fill_dates=("d4_guarantee_date", "d4_hajj"))
                + " FROM orgs_cur o LEFT JOIN org_profiles_cur p ON p.bindrid = o.rid)")
LEDGER_FLAT_CTE = ("ledger_flat AS (SELECT " + _cols("accounts", "a", "d31_") + ", " + _cols("ledger", "l", "d32_")
                   + " FROM accounts_cur a LEFT JOIN ledger_cur l ON l.bindrid = a.rid)")
TOUR_FLAT_CTE = ("tour_flat AS (SELECT " + ", ".join(f't."{c}"' for c in schemas.columns("tours")) + ", "
                 + _cols("tour_legs", "g", "sub_", keep_prefixed=True).replace('g."rid" AS "sub_rid"',
                                                                               'coalesce(g."rid", 0) AS "sub_rid"')
                 + " FROM tours_cur t LEFT JOIN tour_legs_cur g ON g.bindrid = t.rid)")

ORG_FLAT_SQL = _with("orgs", "org_profiles", extra=ORG_FLAT_CTE) + "SELECT * FROM org_flat"
LEDGER_FLAT_SQL = _with("accounts", "ledger", extra=LEDGER_FLAT_CTE) + "SELECT * FROM ledger_flat"
TOUR_FLAT_SQL = _with("tours", "tour_legs", extra=TOUR_FLAT_CTE) + "SELECT * FROM tour_flat"
CURRENT_STATE_TOURS_SQL = _with("tours") + "SELECT * FROM tours_cur"
CURRENT_STATE_LEDGER_SQL = _with("ledger") + "SELECT * FROM ledger_cur"

_BOOKED_SELECT = """SELECT o.d3_rid AS org_rid, o.d3_orgname AS orgname, o.d4_rid AS operator_id,
  o.d4_description AS note, o.d4_allow_auto_tour AS allow_auto_tour, o.d4_list AS list,
  l.d32_rid AS entry_rid, t.qid AS qid, t.rid, t.number, t.country1_id, t.date_start, t.date_end,
  t.airlines, t.airport_start, t.airport_end, t.passport, t.from_cabinet, t.created, t.sub_rid,
  t.sub_date_start, t.sub_date_end, t.sub_airlines, t.sub_airport"""

BOOKED_TOURS_CTE = (f"booked AS ({_BOOKED_SELECT}\n FROM org_flat o JOIN ledger_flat l ON o.d4_rid = l.d31_operatorid\n"
                    " JOIN tour_flat t ON t.tid = o.d4_rid AND t.qid = l.d32_qid\n"
                    " WHERE l.d32_enabled = 1 AND l.d32_mode = 0 AND l.d32_qid > 0\n"
                    "   AND t.created IS NOT NULL AND year(t.created) <> 1970)")
BOOKED_UNMATCHED_CTE = (f"booked AS ({_BOOKED_SELECT}\n FROM org_flat o JOIN ledger_flat l ON o.d4_rid = l.d31_operatorid\n"
                        " LEFT JOIN tour_flat t ON t.tid = o.d4_rid AND t.qid = l.d32_qid\n"
                        " WHERE l.d32_enabled = 1 AND l.d32_mode = 0 AND l.d32_qid > 0)")
_ALL_FLATS = ("orgs", "org_profiles", "accounts", "ledger", "tours", "tour_legs")


def _booked(select: str, unmatched: bool = False) -> str:
    return _with(*_ALL_FLATS, extra=",\n".join([ORG_FLAT_CTE, LEDGER_FLAT_CTE, TOUR_FLAT_CTE,
                                                BOOKED_UNMATCHED_CTE if unmatched else BOOKED_TOURS_CTE])) + select


MONTHS = "['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь']"
GEO_CTE = """geo AS (SELECT a.iata, tw.town AS city, c.country FROM airports a
  LEFT JOIN towns tw ON tw.rid = a.bindrid LEFT JOIN regions r ON r.rid = tw.bindrid
  LEFT JOIN countries c ON c.rid = r.bindrid)"""

BOOKED_TOURS_SQL = _booked("SELECT * FROM booked")
DEPARTURES_BY_MONTH_SQL = _booked(f""", {GEO_CTE}
SELECT b.created, year(b.created) AS year, month(b.created) AS month, {MONTHS}[month(b.created)] AS month_russian,
  b.qid, b.orgname, b.airport_start AS airport, g.country, g.city
FROM booked b LEFT JOIN geo g ON g.iata = b.airport_start""")
DEPARTURES_SQL = _booked(f""", {GEO_CTE}
SELECT b.created, year(b.created) AS year, month(b.created) AS month, b.qid, b.orgname,
  b.airport_start AS airport, g.city, g.country
FROM booked b LEFT JOIN geo g ON g.iata = b.airport_start""")
_TOUR_DETAILS = """
SELECT b.created, b.number AS tourcode, 'https://example.org/queries/' || b.number || '/view' AS tourcode_url,
  b.orgname AS touragent, b.qid, b.date_start, b.date_end, b.airlines, b.airport_start AS airport_kz,
  b.airport_end AS airport_dest, c.country, b.passport, b.note, b.sub_date_start, b.sub_date_end,
  b.sub_airlines, b.sub_airport
FROM booked b LEFT JOIN countries c ON c.rid = b.country1_id"""
TOUR_DETAILS_SQL = _booked(_TOUR_DETAILS)
TOUR_DETAILS_UNMATCHED_SQL = _booked(_TOUR_DETAILS, unmatched=True)
DESTINATIONS_SQL = _booked(f"""
SELECT b.created, year(b.created) AS year, month(b.created) AS month, {MONTHS}[month(b.created)] AS month_russian,
  b.orgname, b.qid, c.country
FROM booked b LEFT JOIN countries c ON c.rid = b.country1_id""")
OPERATOR_SALES_SQL = _booked(f"""
SELECT created, year(created) AS year, month(created) AS month, {MONTHS}[month(created)] AS month_russian, orgname, qid
FROM booked""")
OPERATOR_STATUS_SQL = _booked("""
SELECT created, year(created) AS year, orgname, allow_auto_tour,
  CASE WHEN allow_auto_tour = 1 THEN 'Да' ELSE 'Нет' END AS allow_auto_tour_russian, from_cabinet, list,
  CASE list WHEN 0 THEN 'Туроператоры' WHEN 1 THEN 'Фрахтователи' WHEN 2 THEN 'Вышедшие туроператоры'
    WHEN 3 THEN 'Приостановившиеся деятельность' WHEN 4 THEN 'Скрытые' END AS list_russian, passport, qid
FROM booked""")
OPERATOR_MONTHLY_BOOKINGS_SQL = _booked("""
SELECT year(created) AS year, month(created) AS month, orgname, count(DISTINCT qid) AS bookings, count(*) AS rows
FROM booked GROUP BY 1, 2, 3""")
COUNTRY_MONTHLY_DEPARTURES_SQL = _booked("""
SELECT year(b.created) AS year, month(b.created) AS month, c.country, count(DISTINCT b.qid) AS bookings,
  count(DISTINCT b.orgname) AS operators
FROM booked b LEFT JOIN countries c ON c.rid = b.country1_id GROUP BY 1, 2, 3""")

_OPERATOR_NAMES = """opn AS (SELECT d4_rid AS operator_id, coalesce({name}, 'Нет данных') AS operator_name FROM org_flat
  WHERE d4_enabled = 1 AND coalesce(d4_is_agent, 0) = 0 AND d4_rid IS NOT NULL)"""
OPERATOR_NAMES_SQL = (_with("orgs", "org_profiles", extra=ORG_FLAT_CTE + ",\n" + _OPERATOR_NAMES.format(name="d3_orgname"))
                      + "SELECT * FROM opn")


def _daily_presence(name: str) -> str:
    return _with("orgs", "org_profiles", "tours", extra=ORG_FLAT_CTE + ",\n" + _OPERATOR_NAMES.format(name=name) + """,
slots AS (SELECT t.qid, t.date_start AS ds, t.date_end AS de, nullif(t.airport_end, '') AS ap,
    coalesce(t.tid, 0) AS op, s.c AS country_id
  FROM tours_cur t, unnest([t.country1_id, t.country2_id, t.country3_id, t.country4_id, t.country5_id, t.country6_id]) s(c)
  WHERE t.enabled = 1 AND t.qid IS NOT NULL AND t.date_start IS NOT NULL AND t.date_end IS NOT NULL
    AND t.date_end >= t.date_start AND s.c IS NOT NULL AND s.c <> 0),
days AS (SELECT slots.*, CAST(g.d AS DATE) AS dd FROM slots, generate_series(slots.ds, slots.de, INTERVAL 1 DAY) g(d)),
named AS (SELECT days.*, c.country, c.countryen, c.country_code, a.airport, a.airport_en FROM days
  JOIN countries c ON c.rid = days.country_id AND c.enabled = 1
  LEFT JOIN airports a ON a.iata = days.ap AND a.enabled = 1
  WHERE c.country_code IS NOT NULL AND c.country_code <> '')
""") + """SELECT dd AS as_of_date, strftime(dd, '%d.%m.%Y') AS as_of_date_ru, country_id,
  any_value(coalesce(country, '')) AS country_ru, any_value(coalesce(countryen, '')) AS country_en,
  any_value(country_code) AS country_code, coalesce(ap, '') AS airport_iata,
  coalesce(airport, 'Нет данных') AS airport_ru, coalesce(airport_en, 'Нет данных') AS airport_en,
  op AS touroperator_id, coalesce(any_value(opn.operator_name), 'Нет данных') AS touroperator_name,
  count(DISTINCT qid) FILTER (WHERE dd = ds) AS arrived_cnt, count(DISTINCT qid) FILTER (WHERE dd = de) AS departing_cnt,
  count(DISTINCT qid) AS in_country_cnt,
  greatest(0, count(DISTINCT qid) - count(DISTINCT qid) FILTER (WHERE dd = ds) - count(DISTINCT qid) FILTER (WHERE dd = de))
    AS staying_only_cnt,
  count(DISTINCT qid) AS total_on_date_cnt
FROM named LEFT JOIN opn ON opn.operator_id = named.op
GROUP BY dd, country_id, coalesce(ap, ''), op, coalesce(airport, 'Нет данных'), coalesce(airport_en, 'Нет данных')"""


DAILY_PRESENCE_SQL = _daily_presence("d3_orgname")
DAILY_PRESENCE_TRADE_NAMES_SQL = _daily_presence("d4_tourfirmname")


def _travellers(by_operator: bool, as_of: str = "2024-11-15") -> str:
    org_join = "JOIN org_flat o ON o.d4_rid = t.tid" if by_operator else ""
    org_col = "o.d3_orgname AS orgname, " if by_operator else ""
    group = "orgname, " if by_operator else ""
    tables = ("orgs", "org_profiles", "tours") if by_operator else ("tours",)
    extra = (ORG_FLAT_CTE + ",\n") if by_operator else ""
    return _with(*tables, extra=extra + f"""slots AS (SELECT {org_col}t.qid, t.date_start AS ds, t.date_end AS de, s.c AS country_id
  FROM tours_cur t {org_join}, unnest([t.country1_id, t.country2_id, t.country3_id, t.country4_id, t.country5_id, t.country6_id]) s(c)
  WHERE t.enabled = 1 AND t.qid IS NOT NULL AND t.date_start IS NOT NULL AND t.date_end IS NOT NULL
    AND t.date_end >= t.date_start AND s.c IS NOT NULL AND s.c <> 0),
p AS (SELECT DATE '{as_of}' AS t, date_trunc('month', DATE '{as_of}')::DATE AS b)
""") + f"""SELECT p.t AS as_of_date, strftime(p.t, '%d.%m.%Y') AS as_of_date_ru, {group}country_id,
  any_value(coalesce(c.country, '')) AS country_ru, any_value(coalesce(c.countryen, '')) AS country_en,
  any_value(c.country_code) AS country_code,
  count(DISTINCT qid) FILTER (WHERE ds >= p.b - INTERVAL 1 MONTH AND ds < p.b) AS departed_prev_month_cnt,
  count(DISTINCT qid) FILTER (WHERE ds >= p.b AND ds <= p.t) AS departed_curr_month_cnt,
  count(DISTINCT qid) FILTER (WHERE ds <= p.t AND p.t < de) AS today_there_cnt,
  count(DISTINCT qid) FILTER (WHERE de = p.t) AS return_today_cnt,
  count(DISTINCT qid) FILTER (WHERE de = p.t + 1) AS return_tomorrow_cnt,
  count(DISTINCT qid) FILTER (WHERE de = p.t + 2) AS return_after_tomorrow_cnt
FROM slots JOIN countries c ON c.rid = slots.country_id AND c.enabled = 1, p
WHERE c.country_code IS NOT NULL AND c.country_code <> ''
GROUP BY p.t, {group}country_id"""


TRAVELLERS_ABROAD_SQL = _travellers(True)
TRAVELLERS_ABROAD_BY_COUNTRY_SQL = _travellers(False)

_AGENT_CITY_CTE = """agent_city AS (SELECT bindrid,
    arg_max(trim(town), struct_pack(c := changed, r := rid)) FILTER (WHERE trim(town) <> '') AS city
  FROM towns WHERE enabled = 1 AND bindrid IS NOT NULL GROUP BY bindrid)"""
AGENT_CITY_SQL = "WITH " + _AGENT_CITY_CTE + " SELECT * FROM agent_city"


def _agent_directory_cte(agents_only: bool) -> str:
    agent = "AND coalesce(d4_is_agent, 1) = 1" if agents_only else ""
    return f"""dir AS (SELECT d3_rid AS agent_rid, any_value(trim(d3_bin)) AS iin_bin,
    any_value(nullif(trim(d3_orgname), '')) AS company_name, any_value(nullif(trim(d3_town), '')) AS company_city,
    any_value(nullif(trim(d3_site), '')) AS site,
    arg_max(d4_rid, struct_pack(o := coalesce(d4_changed, d3_changed), r := d4_rid)) AS agent_dict4_id,
    arg_max(d4_status, struct_pack(o := coalesce(d4_changed, d3_changed), r := d4_rid))
      FILTER (WHERE d4_status IS NOT NULL) AS login_cabinet_flag
  FROM org_flat WHERE d3_enabled = 1 AND trim(d3_bin) <> '' {agent} GROUP BY d3_rid)"""


AGENT_DIRECTORY_SQL = _with("orgs", "org_profiles", extra=ORG_FLAT_CTE + ",\n" + _agent_directory_cte(True)) + "SELECT * FROM dir"

# Bookings, entries and booked amount per month, operator and issuing agency; amounts once per entry.
OPERATOR_AGENT_MATRIX_SQL = _with(*_ALL_FLATS, extra=",\n".join([
    ORG_FLAT_CTE, LEDGER_FLAT_CTE, TOUR_FLAT_CTE, BOOKED_TOURS_CTE, _agent_directory_cte(True)])) + """,
r AS (SELECT CAST(date_trunc('month', b.created) AS DATE) AS month_start, b.orgname,
    nullif(trim(t.touragent_bin), '') AS iin_bin, b.entry_rid, b.qid, l.d32_money AS money
  FROM booked b LEFT JOIN ledger_flat l ON l.d32_rid = b.entry_rid LEFT JOIN tours_cur t ON t.rid = b.rid),
per_entry AS (SELECT month_start, orgname, iin_bin, entry_rid, max(qid) AS qid, max(money) AS money
  FROM r GROUP BY month_start, orgname, iin_bin, entry_rid),
names AS (SELECT iin_bin AS dir_bin, min(company_name) AS agency_name FROM dir GROUP BY iin_bin)
SELECT p.month_start, p.orgname, p.iin_bin, coalesce(any_value(n.agency_name), 'Нет данных') AS agency_name,
  count(DISTINCT p.qid) AS bookings, count(*) AS entries, sum(p.money) AS sold_amount
FROM per_entry p LEFT JOIN names n ON n.dir_bin = p.iin_bin
GROUP BY p.month_start, p.orgname, p.iin_bin"""

AGENT_TOURS_SQL = _with("orgs", "org_profiles", "tours", "tour_legs", extra=ORG_FLAT_CTE + ",\n" + TOUR_FLAT_CTE) + """
SELECT CASE WHEN t.touragent_bin IS NULL OR t.touragent_bin = '' THEN 'Неизвестный БИН' ELSE trim(t.touragent_bin) END AS bin,
  CASE WHEN o.d4_tourfirmname IS NULL OR o.d4_tourfirmname = '' THEN 'Неизвестные' ELSE trim(o.d4_tourfirmname) END AS orgname,
  t.qid, t.created, year(t.created) AS year, month(t.created) AS month
FROM tour_flat t LEFT JOIN org_flat o ON o.d3_bin = t.touragent_bin"""


def _issuing(agents_only: bool) -> str:
    return _with("orgs", "org_profiles", "tours", "tour_legs",
                 extra=",\n".join([ORG_FLAT_CTE, TOUR_FLAT_CTE, _agent_directory_cte(agents_only), _AGENT_CITY_CTE]) + """,
rows AS (SELECT t.*, nullif(trim(t.touragent_bin), '') AS iin, d.*, ac.city AS agent_city_name
  FROM tour_flat t LEFT JOIN dir d ON d.iin_bin = nullif(trim(t.touragent_bin), '')
  LEFT JOIN agent_city ac ON ac.bindrid = d.agent_rid WHERE t.enabled = 1)
""")


AGENT_ISSUANCE_SQL = _issuing(True) + f"""SELECT qid, rid AS tour_rid, number AS tourcode_number, CAST(created AS TIMESTAMP) AS created_dt,
  created AS created_date, date_trunc('month', created)::DATE AS month_start, year(created) AS year,
  month(created) AS month_num, coalesce({MONTHS}[month(created)], 'Декабрь') AS month_ru, iin AS iin_bin,
  company_name, coalesce(agent_city_name, company_city) AS city,
  coalesce(company_name, 'Нет данных') AS company_name_label,
  coalesce(agent_city_name, company_city, 'Нет данных') AS city_label,
  coalesce(from_cabinet, 0) AS from_cabinet_flag,
  CASE WHEN coalesce(from_cabinet, 0) = 1 THEN 'Ручной ввод' ELSE 'Кабинет' END AS from_cabinet_label,
  agent_dict4_id, 'https://example.org/agent/' || CAST(agent_dict4_id AS VARCHAR) || '/home' AS cabinet_url,
  CASE WHEN agent_dict4_id IS NOT NULL THEN 'Кабинет' ELSE 'Нет ссылки' END AS cabinet_link_text,
  login_cabinet_flag,
  CASE WHEN login_cabinet_flag = 1 THEN 'Да' WHEN login_cabinet_flag = 0 THEN 'Нет' ELSE 'Нет данных' END AS login_cabinet_label,
  1 AS issued_cnt
FROM rows"""
AGENT_CITY_TOURS_SQL = _issuing(False) + """SELECT
  CASE WHEN touragent_bin IS NULL OR touragent_bin = '' THEN 'Неизвестный БИН' ELSE trim(touragent_bin) END AS bin,
  CASE WHEN company_name IS NULL OR company_name = '' THEN 'Неизвестные' ELSE company_name END AS orgname,
  CASE WHEN coalesce(agent_city_name, company_city) IS NULL OR coalesce(agent_city_name, company_city) = ''
    THEN 'Неизвестный город' ELSE trim(coalesce(agent_city_name, company_city)) END AS city,
  qid, created, year(created) AS year, month(created) AS month
FROM rows"""
AGENT_MONTHLY_ISSUANCE_SQL = ("WITH issuance AS (" + AGENT_ISSUANCE_SQL + ")\n"
                              "SELECT month_start, iin_bin, company_name_label, city_label, sum(issued_cnt) AS issued_rows, "
                              "count(DISTINCT qid) AS distinct_qid, count(DISTINCT tour_rid) AS distinct_tours "
                              "FROM issuance GROUP BY 1, 2, 3, 4")

DEPARTURE_GEOGRAPHY_SQL = """SELECT a.rid AS airport_rid, a.iata, a.airport, a.airport_en, a.bindrid AS town_rid,
  tw.town AS city, tw.bindrid AS region_rid, r.bindrid AS country_rid, c.country, c.countryen
FROM airports a LEFT JOIN towns tw ON tw.rid = a.bindrid LEFT JOIN regions r ON r.rid = tw.bindrid
LEFT JOIN countries c ON c.rid = r.bindrid"""

CURRENT_WATERMARK_SQL = """SELECT table_name, arg_max(last_changed, updated_at) AS last_changed
FROM load_marks GROUP BY table_name"""
_W = "(SELECT arg_max(last_changed, updated_at) FROM load_marks WHERE table_name = 'tours')"
CHANGE_SCAN_SQL = f"SELECT * FROM tours WHERE changed >= {_W} - INTERVAL 5 MINUTE"
NEWEST_ROWS_SQL = "SELECT * FROM tours WHERE changed = (SELECT max(changed) FROM tours)"
TRIP_SPAN_OUTLIERS_SQL = _with("tours") + """SELECT rid, qid, date_start, date_end, (date_end - date_start) + 1 AS days
FROM tours_cur WHERE enabled = 1 AND date_start IS NOT NULL AND date_end IS NOT NULL AND date_end >= date_start
  AND (date_end - date_start) + 1 > 366"""
ORPHAN_BOOKINGS_SQL = _with("ledger", "tours") + """SELECT rid, bindrid, qid, money FROM ledger_cur l
WHERE enabled = 1 AND mode = 0 AND qid > 0 AND NOT EXISTS (SELECT 1 FROM tours_cur t WHERE t.qid = l.qid)"""
WATERMARK_REWINDS_SQL = """SELECT DISTINCT m.table_name, m.updated_at, m.last_changed, p.previous_max
FROM load_marks m, LATERAL (SELECT max(e.last_changed) AS previous_max FROM load_marks e
  WHERE e.table_name = m.table_name AND e.updated_at < m.updated_at) p
WHERE m.last_changed IS NOT NULL AND m.last_changed < p.previous_max"""
LATE_VERSIONS_SQL = """SELECT DISTINCT r.rid, r.load_id, r.changed, p.newer_changed,
  CAST(floor(epoch_us(p.newer_changed) - epoch_us(r.changed)) // 1000000 AS BIGINT) AS lag_seconds
FROM tours r, LATERAL (SELECT max(e.changed) AS newer_changed FROM tours e WHERE e.rid = r.rid AND e.load_id < r.load_id) p
WHERE r.changed < p.newer_changed"""
BIN_FANOUT_SQL = _with("orgs", "org_profiles", "tours", "tour_legs", extra=ORG_FLAT_CTE + ",\n" + TOUR_FLAT_CTE) + """,
t AS (SELECT touragent_bin, count(*) AS tour_rows FROM tour_flat WHERE touragent_bin IS NOT NULL GROUP BY 1),
o AS (SELECT d3_bin, count(*) AS org_rows FROM org_flat WHERE d3_bin IS NOT NULL GROUP BY 1)
SELECT t.touragent_bin, t.tour_rows, o.org_rows, t.tour_rows * o.org_rows AS joined_rows
FROM t JOIN o ON o.d3_bin = t.touragent_bin WHERE o.org_rows >= 2"""
FRESHNESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min(changed) AS min_changed, max(changed) AS max_changed, count(*) AS row_count FROM {t}"
    for t in (*schemas.CHANGE_LOGS, *schemas.GEOGRAPHY))
FUTURE_DATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE changed > TIMESTAMP '2025-01-01 00:00:00') AS future_rows, "
    f"count(DISTINCT rid) FILTER (WHERE changed > TIMESTAMP '2025-01-01 00:00:00') AS future_keys, "
    f"max(changed) AS max_changed FROM {t}" for t in schemas.CHANGE_LOGS)
LOAD_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, b.bound, count(*) FILTER (WHERE x.changed >= b.bound) AS rows_read, count(*) AS rows_total, "
    f"count(DISTINCT x.rid) AS current_keys, count(*) - count(DISTINCT x.rid) AS difference "
    f"FROM {t} x, (SELECT (SELECT arg_max(last_changed, updated_at) FROM load_marks WHERE table_name = '{t}') "
    f"- INTERVAL 5 MINUTE AS bound) b GROUP BY b.bound" for t in schemas.CHANGE_LOGS)
RAW_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(DISTINCT rid) FROM {t}) AS keys,
  (SELECT count(*) FROM (SELECT DISTINCT rid, changed FROM {t})) AS versions,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_id) FROM {t}))
    AS overlap_repeats,
  (SELECT max(n) FROM (SELECT count(DISTINCT changed) AS n FROM {t} GROUP BY rid)) AS max_versions"""
    for t in schemas.CHANGE_LOGS)
LOCAL_CHANGE_TIMES_SQL = _with("tours") + """SELECT rid, changed AS changed_utc,
  CAST(timezone('Asia/Almaty', CAST(changed AS TIMESTAMP) AT TIME ZONE 'UTC') AS TIMESTAMP) AS changed_local FROM tours_cur"""

TOUR_HISTORY_SQL = """SELECT *, lead(changed) OVER (PARTITION BY rid ORDER BY changed) AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT * FROM tours QUALIFY row_number() OVER (PARTITION BY rid, changed ORDER BY load_id DESC) = 1)"""
ORG_IDENTITY_GROUPS_SQL = """WITH RECURSIVE held AS (SELECT DISTINCT rid, nullif(trim(bin), '') AS bin FROM orgs),
links AS (SELECT DISTINCT a.rid AS a, b.rid AS b FROM held a JOIN held b USING (bin)),
reached AS (SELECT rid, rid AS other FROM held UNION SELECT r.rid, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT r.rid, min(r.other) AS group_rid, count(DISTINCT r.other) AS group_orgs, count(DISTINCT h.bin) AS group_bins
FROM reached r JOIN held h ON h.rid = r.other GROUP BY r.rid"""
LEDGER_BALANCE_DRIFT_SQL = _with("ledger") + """, versions AS (
  SELECT rid, changed, arg_max_null(balance, load_id) AS stored_balance FROM accounts GROUP BY rid, changed),
sums AS (SELECT v.*, coalesce(sum(l.money), 0) AS ledger_balance, count(l.rid) AS entries FROM versions v LEFT JOIN ledger_cur l
  ON l.enabled = 1 AND l.bindrid = v.rid AND coalesce(l.datetime, l.changed) <= v.changed GROUP BY ALL)
SELECT *, stored_balance - ledger_balance AS drift, drift - lag(stored_balance - ledger_balance) OVER (PARTITION BY rid ORDER BY changed) AS drift_change
FROM sums"""
LEG_SEQUENCE_GAPS_SQL = _with("tours", "tour_legs") + """, placed AS (
  SELECT l.bindrid, count(*) AS legs, count(*) FILTER (p.leg_no >= 1) AS placed, list(DISTINCT p.leg_no) FILTER (p.leg_no >= 1) AS held
  FROM tour_legs_cur l LEFT JOIN leg_positions p ON p.rid = l.rid GROUP BY l.bindrid),
gaps AS (SELECT *, list_filter(range(1, list_max(held) + 1), lambda n: NOT list_contains(held, n)) AS missing FROM placed WHERE placed > 0)
SELECT t.rid, t.qid, legs, len(missing) AS skipped, list_min(missing) AS first_skipped, placed - len(held) AS repeated, legs - placed AS unplaced
FROM gaps JOIN tours_cur t ON t.rid = gaps.bindrid WHERE len(missing) > 0 OR placed > len(held)"""
LOAD_LAG_PROFILE_SQL = "\nUNION ALL\n".join(f"""SELECT '{t}' AS table_name, count(*) AS versions, count(*) FILTER (lag IS NULL) AS unknown_load,
  count(*) FILTER (lag < 0) AS future_versions, quantile_disc(lag, 0.5) FILTER (lag >= 0) AS p50_seconds,
  quantile_disc(lag, 0.95) FILTER (lag >= 0) AS p95_seconds, quantile_disc(lag, 0.99) FILTER (lag >= 0) AS p99_seconds,
  max(lag) FILTER (lag >= 0) AS max_seconds, count(*) FILTER (lag > 2100) AS beyond_overlap
FROM (SELECT date_diff('second', date_trunc('second', v.changed), date_trunc('second', l.started_at)) AS lag
  FROM (SELECT rid, changed, min(load_id) AS load_id FROM {t} GROUP BY ALL) v LEFT JOIN loads l USING (load_id))""" for t in schemas.CHANGE_LOGS)
STRANDED_TRAVELLERS_SQL = _with("orgs", "org_profiles", "tours", "accounts", "ledger", extra=ORG_FLAT_CTE) + """,
names AS (SELECT d4_rid, coalesce(d3_orgname, 'Нет данных') AS operator_name FROM org_flat WHERE d4_enabled = 1 AND coalesce(d4_is_agent, 0) = 0)
SELECT t.rid, t.qid, t.number, t.passport, CASE WHEN t.date_start > DATE '2024-11-15' THEN 'to depart' ELSE 'abroad' END AS situation,
  t.tid AS operator_id, coalesce(n.operator_name, 'Нет данных') AS operator_name, c.country, t.date_start, t.date_end, t.airport_end, t.flight_end,
  coalesce((SELECT sum(l.money) FROM ledger_cur l JOIN accounts_cur a ON a.rid = l.bindrid
    WHERE l.enabled = 1 AND l.mode = 0 AND l.qid > 0 AND l.qid = t.qid AND a.operatorid = t.tid), 0) AS booked_money
FROM tours_cur t JOIN org_profiles_cur p ON p.rid = t.tid AND p.list IN (2, 3)
LEFT JOIN names n ON n.d4_rid = t.tid LEFT JOIN countries c ON c.rid = t.country1_id
WHERE t.enabled = 1 AND t.date_end >= t.date_start AND (t.date_start > DATE '2024-11-15' OR t.date_end > DATE '2024-11-15')"""
BOOKING_TOUR_DEFAULTS_SQL = _with("accounts", "ledger", "tours") + """SELECT l.rid AS entry_rid, a.operatorid AS operator_id, l.qid AS booking_id, l.money,
  CASE WHEN t.rid IS NULL THEN 0 ELSE t.rid END AS tour_rid, CASE WHEN t.rid IS NULL THEN '' ELSE t.number END AS number,
  CASE WHEN t.rid IS NULL THEN 0 ELSE t.country1_id END AS country1_id, CASE WHEN t.rid IS NULL THEN DATE '1970-01-01' ELSE t.date_start END AS date_start,
  CASE WHEN t.rid IS NULL THEN DATE '1970-01-01' ELSE t.date_end END AS date_end, CASE WHEN t.rid IS NULL THEN '' ELSE t.airport_start END AS airport_start,
  CASE WHEN t.rid IS NULL THEN '' ELSE t.airport_end END AS airport_end, CASE WHEN t.rid IS NULL THEN 0 ELSE t.from_cabinet END AS from_cabinet,
  CASE WHEN t.rid IS NULL THEN DATE '1970-01-01' ELSE t.created END AS created
FROM accounts_cur a JOIN ledger_cur l ON l.bindrid = a.rid LEFT JOIN tours_cur t ON t.tid = a.operatorid AND t.qid = l.qid
WHERE l.enabled = 1 AND l.mode = 0 AND l.qid > 0"""

ACCOUNT_STATEMENTS_SQL = _with("accounts", "ledger") + """, entries AS (SELECT a.rid, coalesce(l.money, 0) AS money,
  CASE WHEN l.mode = 1 THEN 't' WHEN l.mode = 0 AND l.qid > 0 THEN 'b' ELSE 'o' END AS kind, CAST(date_trunc('month', coalesce(l.datetime, l.changed)) AS DATE) AS booked
  FROM ledger_cur l JOIN accounts_cur a ON a.rid = l.bindrid WHERE l.enabled = 1),
months AS (SELECT rid, CAST(unnest(generate_series(min(booked), max(booked), INTERVAL 1 MONTH)) AS DATE) AS month FROM entries GROUP BY rid)
SELECT m.rid AS account_id, m.month, any_value(a.operatorid) AS operator_id, any_value(a.currency) AS currency,
  coalesce(sum(e.money) FILTER (e.booked < m.month), 0) AS opening_balance, coalesce(sum(e.money) FILTER (e.booked = m.month AND kind = 't'), 0) AS topups,
  coalesce(sum(e.money) FILTER (e.booked = m.month AND kind = 'b'), 0) AS bookings, coalesce(sum(e.money) FILTER (e.booked = m.month AND kind = 'o'), 0) AS other,
  coalesce(sum(e.money) FILTER (e.booked <= m.month), 0) AS closing_balance, count(*) FILTER (e.booked = m.month) AS entries
FROM months m JOIN accounts_cur a USING (rid) JOIN entries e USING (rid) GROUP BY m.rid, m.month"""
BOOKING_CHARGE_AUDIT_SQL = _with("tours", "accounts", "ledger") + """SELECT * FROM (SELECT t.rid, t.qid, t.tid AS operator_id, count(l.rid) AS charges,
  coalesce(sum(l.money), 0) AS charged_money, coalesce(t.enabled = 1, false) AND count(l.rid) = 0 AS uncharged, count(l.rid) > 1 AS repeated,
  coalesce(bool_or(a.operatorid <> t.tid), false) AS other_operator, NOT coalesce(t.enabled = 1, false) AND count(l.rid) > 0 AS deleted_charged
FROM tours_cur t LEFT JOIN ledger_cur l ON l.qid = t.qid AND l.enabled = 1 AND l.mode = 0 LEFT JOIN accounts_cur a ON a.rid = l.bindrid
WHERE t.qid > 0 GROUP BY t.rid, t.qid, t.tid, t.enabled) WHERE uncharged OR repeated OR other_operator OR deleted_charged"""
TOUR_CHANGE_AUDIT_SQL = ("WITH v AS (SELECT * FROM tours QUALIFY row_number() OVER (PARTITION BY rid, changed ORDER BY load_id DESC) = 1),\n"
  "w AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY changed) AS n FROM v)\n" + "\nUNION ALL ".join(
  f"""SELECT b.rid, b.changed, '{c}' AS column_name, b."user", CAST(a."{c}" AS VARCHAR) AS old_value, CAST(b."{c}" AS VARCHAR) AS new_value
  FROM w a JOIN w b ON a.rid = b.rid AND a.n + 1 = b.n WHERE a."{c}" IS DISTINCT FROM b."{c}\"""" for c in schemas.columns("tours") if c not in ("rid", "changed", "user")))
STREAMING_ACCOUNT_BALANCES_SQL = _with("ledger") + """SELECT a.bindrid AS account_id, coalesce(sum(c.money), 0) AS balance, count(c.rid) AS entries
FROM (SELECT DISTINCT bindrid FROM ledger WHERE bindrid IS NOT NULL) a LEFT JOIN ledger_cur c ON c.bindrid = a.bindrid AND c.enabled = 1 GROUP BY a.bindrid"""

# Query name -> reference SQL, for the jobs of the same name.
REFERENCE_SQL: dict[str, str] = {
    "current_state_tours": CURRENT_STATE_TOURS_SQL,
    "current_state_ledger": CURRENT_STATE_LEDGER_SQL,
    "org_flat": ORG_FLAT_SQL,
    "ledger_flat": LEDGER_FLAT_SQL,
    "tour_flat": TOUR_FLAT_SQL,
    "booked_tours": BOOKED_TOURS_SQL,
    "operator_names": OPERATOR_NAMES_SQL,
    "agent_directory": AGENT_DIRECTORY_SQL,
    "agent_city": AGENT_CITY_SQL,
    "departure_geography": DEPARTURE_GEOGRAPHY_SQL,
    "daily_presence": DAILY_PRESENCE_SQL,
    "daily_presence_trade_names": DAILY_PRESENCE_TRADE_NAMES_SQL,
    "travellers_abroad": TRAVELLERS_ABROAD_SQL,
    "travellers_abroad_by_country": TRAVELLERS_ABROAD_BY_COUNTRY_SQL,
    "departures_by_month": DEPARTURES_BY_MONTH_SQL,
    "departures": DEPARTURES_SQL,
    "tour_details": TOUR_DETAILS_SQL,
    "tour_details_unmatched": TOUR_DETAILS_UNMATCHED_SQL,
    "destinations": DESTINATIONS_SQL,
    "operator_sales": OPERATOR_SALES_SQL,
    "operator_status": OPERATOR_STATUS_SQL,
    "operator_monthly_bookings": OPERATOR_MONTHLY_BOOKINGS_SQL,
    "operator_agent_matrix": OPERATOR_AGENT_MATRIX_SQL,
    "country_monthly_departures": COUNTRY_MONTHLY_DEPARTURES_SQL,
    "agent_tours": AGENT_TOURS_SQL,
    "agent_issuance": AGENT_ISSUANCE_SQL,
    "agent_city_tours": AGENT_CITY_TOURS_SQL,
    "agent_monthly_issuance": AGENT_MONTHLY_ISSUANCE_SQL,
    "current_watermark": CURRENT_WATERMARK_SQL,
    "change_scan": CHANGE_SCAN_SQL,
    "newest_rows": NEWEST_ROWS_SQL,
    "trip_span_outliers": TRIP_SPAN_OUTLIERS_SQL,
    "orphan_bookings": ORPHAN_BOOKINGS_SQL,
    "watermark_rewinds": WATERMARK_REWINDS_SQL,
    "late_versions": LATE_VERSIONS_SQL,
    "bin_fanout": BIN_FANOUT_SQL,
    "freshness_profile": FRESHNESS_PROFILE_SQL,
    "future_dated_rows": FUTURE_DATED_ROWS_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "raw_duplicate_profile": RAW_DUPLICATE_PROFILE_SQL,
    "local_change_times": LOCAL_CHANGE_TIMES_SQL,
    "tour_history": TOUR_HISTORY_SQL,
    "org_identity_groups": ORG_IDENTITY_GROUPS_SQL,
    "account_statements": ACCOUNT_STATEMENTS_SQL,
    "booking_charge_audit": BOOKING_CHARGE_AUDIT_SQL,
    "tour_change_audit": TOUR_CHANGE_AUDIT_SQL,
    "streaming_account_balances": STREAMING_ACCOUNT_BALANCES_SQL,
    "ledger_balance_drift": LEDGER_BALANCE_DRIFT_SQL,
    "leg_sequence_gaps": LEG_SEQUENCE_GAPS_SQL,
    "load_lag_profile": LOAD_LAG_PROFILE_SQL,
    "stranded_travellers": STRANDED_TRAVELLERS_SQL,
    "booking_tour_defaults": BOOKING_TOUR_DEFAULTS_SQL,
}
