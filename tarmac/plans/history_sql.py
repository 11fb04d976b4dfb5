"""Independent SQL (DuckDB dialect) for the history queries, used by the tests.

Each constant states a query's result independently of the Spark code, over
views named after the input tables.  Ratios are rounded from exact integers:
``round_sql`` turns ``s / n`` into halves-away-from-zero rounding without
floating point, and means of measures are summed as DECIMAL first.
"""

from __future__ import annotations

DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def num(col: str) -> str:
    """Decimal text -> finite double or NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '{DECIMAL_TEXT}') "
            f"AND isfinite(TRY_CAST(trim({col}) AS DOUBLE)) THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def whole(col: str) -> str:
    """Decimal text truncated toward zero to INTEGER, or NULL."""
    return f"TRY_CAST(trunc({num(col)}) AS INTEGER)"


def round_sql(s: str, n: str, dp: int, half_even: bool = False, scale: int = 0) -> str:
    """Exact rounding of s / n to dp decimals; s and n exact with at most ``scale`` decimals."""
    k = 10**dp
    u = 10**scale
    a = f"CAST(abs({s}) * {u} AS HUGEINT) * {k}"
    b = f"CAST(abs({n}) * {u} AS HUGEINT)"
    q = f"({a} // {b})"
    r2 = f"(2 * ({a} - {q} * {b}))"
    if half_even:
        up = f"({r2} > {b} OR ({r2} = {b} AND {q} % 2 = 1))"
    else:
        up = f"({r2} >= {b})"
    mag = f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN ({s} < 0) <> ({n} < 0) THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {n} <> 0 THEN CAST({sign} * {mag} AS DOUBLE) / {k} END)"


FLIGHTS_SQL = f"""
SELECT * FROM (
  SELECT {whole('Year')} AS Year, {whole('Quarter')} AS Quarter, {whole('Month')} AS Month,
         {whole('DayofMonth')} AS DayOfMonth, {whole('DayOfWeek')} AS DayOfWeek,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(FlightDate AS DATE) END AS FlightDate,
         Reporting_Airline, Origin, OriginCityName, OriginState, Dest, DestCityName, DestState, DepTimeBlk,
         {num('DepDelay')} AS DepDelay, {num('DepDel15')} AS DepDel15,
         {num('ArrDelay')} AS ArrDelay, {num('ArrDel15')} AS ArrDel15,
         coalesce({whole('Cancelled')}, 0) AS Cancelled, coalesce(CancellationCode, '') AS CancellationCode,
         coalesce({whole('Diverted')}, 0) AS Diverted, {num('Distance')} AS Distance,
         {num('CarrierDelay')} AS CarrierDelay, {num('WeatherDelay')} AS WeatherDelay,
         {num('NASDelay')} AS NASDelay, {num('SecurityDelay')} AS SecurityDelay,
         {num('LateAircraftDelay')} AS LateAircraftDelay
  FROM flight_records
) WHERE FlightDate IS NOT NULL
"""

ENRICHED_SQL = """
SELECT Year, Month, DayOfWeek, Reporting_Airline, Origin, OriginCityName, OriginState, Dest, DepTimeBlk,
       DepDelay, DepDel15, ArrDelay, Cancelled, Diverted,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay,
       CASE WHEN DepDel15 = 1 THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN Cancelled = 0 AND Diverted = 0 THEN 1 ELSE 0 END AS is_operated,
       CASE WHEN regexp_full_match(substr(DepTimeBlk, 1, 2), '[0-9]{2}')
            THEN CAST(substr(DepTimeBlk, 1, 2) AS INTEGER) END AS dep_hour,
       concat_ws('-', Origin, Dest) AS route,
       CASE WHEN Month IN (12, 1, 2) THEN 'Winter' WHEN Month IN (3, 4, 5) THEN 'Spring'
            WHEN Month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM flights
"""

_WITH = f"WITH flights AS ({FLIGHTS_SQL}), enriched AS ({ENRICHED_SQL})"

_DEP_SUM = "sum(CAST(DepDelay AS DECIMAL(18,6)))"
_ARR_SUM = "sum(CAST(ArrDelay AS DECIMAL(18,6)))"
METRICS_SELECT = f"""
       CAST(count(*) AS BIGINT) AS total_flights,
       CAST(sum(Cancelled) AS BIGINT) AS cancelled,
       CAST(sum(is_delayed) AS BIGINT) AS delayed,
       {round_sql(_DEP_SUM, 'count(DepDelay)', 2, scale=6)} AS avg_dep_delay,
       {round_sql(_ARR_SUM, 'count(ArrDelay)', 2, scale=6)} AS avg_arr_delay,
       {round_sql('100 * sum(is_delayed)', 'sum(is_operated)', 2)} AS delay_rate,
       {round_sql('100 * sum(Cancelled)', 'count(*)', 2)} AS cancellation_rate
"""


def _mart(keys: str, group: str) -> str:
    return f"{_WITH} SELECT {keys}, {METRICS_SELECT} FROM enriched GROUP BY {group}"


ENRICH_FLIGHTS_SQL = f"{_WITH} SELECT * FROM enriched"
FLIGHT_METRICS_SQL = _mart("Reporting_Airline, Origin", "Reporting_Airline, Origin")
AGG_AIRLINE_SQL = _mart("Reporting_Airline AS airline", "Reporting_Airline")
AGG_AIRPORT_SQL = _mart("Origin AS airport, OriginCityName AS city, OriginState AS state",
                        "Origin, OriginCityName, OriginState")
AGG_HOUR_SQL = _mart("dep_hour", "dep_hour")
AGG_MONTH_SQL = _mart("Year AS year, Month AS month, season", "Year, Month, season")
AGG_DAYOFWEEK_SQL = _mart("DayOfWeek AS day_of_week", "DayOfWeek")
AGG_ROUTE_SQL = _mart("route, Origin AS origin, Dest AS dest", "route, Origin, Dest")

_CAUSE_TOTAL = "sum(CAST({c} AS DECIMAL(18,6)))"
AGG_DELAY_CAUSE_SQL = f"""
WITH flights AS ({FLIGHTS_SQL}),
totals AS (
  SELECT coalesce({_CAUSE_TOTAL.format(c='CarrierDelay')}, 0) AS c1,
         coalesce({_CAUSE_TOTAL.format(c='WeatherDelay')}, 0) AS c2,
         coalesce({_CAUSE_TOTAL.format(c='NASDelay')}, 0) AS c3,
         coalesce({_CAUSE_TOTAL.format(c='SecurityDelay')}, 0) AS c4,
         coalesce({_CAUSE_TOTAL.format(c='LateAircraftDelay')}, 0) AS c5
  FROM flights),
causes AS (
  SELECT 'Carrier' AS cause, c1 AS m, c1 + c2 + c3 + c4 + c5 AS t FROM totals UNION ALL
  SELECT 'Weather', c2, c1 + c2 + c3 + c4 + c5 FROM totals UNION ALL
  SELECT 'NAS', c3, c1 + c2 + c3 + c4 + c5 FROM totals UNION ALL
  SELECT 'Security', c4, c1 + c2 + c3 + c4 + c5 FROM totals UNION ALL
  SELECT 'Late Aircraft', c5, c1 + c2 + c3 + c4 + c5 FROM totals)
SELECT cause, CAST(m AS DOUBLE) AS total_delay_minutes, {round_sql('100 * m', 't', 2, scale=6)} AS pct
FROM causes
"""

AIRLINE_SCORECARD_SQL = f"""
WITH a AS ({AGG_AIRLINE_SQL})
SELECT a.airline,
       CASE WHEN a.airline IS NOT NULL THEN coalesce(c.name, a.airline) END AS name,
       CASE WHEN a.airline IS NOT NULL THEN coalesce(c.name, a.airline) || ' (' || a.airline || ')' END AS label,
       a.total_flights, a.cancelled, a.delayed, a.avg_dep_delay, a.avg_arr_delay, a.delay_rate,
       a.cancellation_rate
FROM a LEFT JOIN carriers c ON c.code = a.airline
"""

CHECK_ROW_COUNT_SQL = f"""
WITH flights AS ({FLIGHTS_SQL})
SELECT CAST(count(*) AS BIGINT) AS actual, CAST(14080680 AS BIGINT) AS expected, count(*) = 14080680 AS ok
FROM flights
"""

PROFILE_RAW_SQL = """
SELECT CAST((SELECT count(*) FROM (DESCRIBE flight_records)) AS INTEGER) AS n_columns,
       CAST(count(*) AS BIGINT) AS n_rows
FROM flight_records
"""

_MART_SQL = {"agg_airline": AGG_AIRLINE_SQL, "agg_airport": AGG_AIRPORT_SQL, "agg_hour": AGG_HOUR_SQL,
             "agg_month": AGG_MONTH_SQL, "agg_dayofweek": AGG_DAYOFWEEK_SQL, "agg_route": AGG_ROUTE_SQL,
             "agg_delay_cause": AGG_DELAY_CAUSE_SQL}

LOAD_FLIGHT_HISTORY_SQL = FLIGHTS_SQL
READ_FLIGHT_FILE_SQL = "SELECT * FROM flight_records"

BUILD_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in _MART_SQL.items())

REFRESH_HISTORY_SQL = (f"SELECT 'flights' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({FLIGHTS_SQL}) "
                       + " ".join(f"UNION ALL SELECT '{name}', CAST(count(*) AS BIGINT) FROM ({sql})"
                                  for name, sql in _MART_SQL.items()))

_REPLAY_ROWS = f"""
SELECT CASE WHEN trim(Reporting_Airline) IS NULL OR trim(Reporting_Airline) = '' THEN 'UNKNOWN'
            ELSE trim(Reporting_Airline) END AS airline,
       {num('ArrDelay')} AS arr_delay, {num('DepDelay')} AS dep_delay, coalesce({whole('Cancelled')}, 0) AS cancelled
FROM flight_records
WHERE regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(FlightDate AS DATE) IS NOT NULL
"""

REPLAY_HISTORY_LIVE_SQL = f"""
SELECT airline, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE arr_delay > 15) AS BIGINT) AS delayed_flights,
       CAST(count(arr_delay) AS BIGINT) AS flights_with_arr_delay, CAST(sum(cancelled) AS BIGINT) AS cancelled_flights,
       CAST(coalesce(sum(CAST(dep_delay AS DECIMAL(18,6))), 0) AS DOUBLE) AS total_dep_delay
FROM ({_REPLAY_ROWS}) WHERE airline <> 'UNKNOWN' GROUP BY airline
"""

KNOCK_ON_DELAYS_SQL = f"""
WITH flights AS (
  SELECT row_number() OVER () AS id, Tail_Number AS tail, FlightDate AS day, CRSDepTime AS clock, Origin AS origin,
         {num('DepDelay')} AS late_out, {num('ArrDelay')} AS late_in
  FROM (SELECT DISTINCT * FROM flight_records)
  WHERE regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(FlightDate AS DATE) IS NOT NULL
    AND coalesce({whole('Cancelled')}, 0) = 0 AND trim(Tail_Number) <> '' AND regexp_full_match(CRSDepTime, '[0-9]{{4}}')
), turns AS (
  SELECT f.*, p.id IS NOT NULL AS turned, p.late_in >= 15 AS inbound,
         p.late_in >= 15 AND f.late_out >= 15 AS knocked, least(p.late_in, f.late_out) AS minutes
  FROM flights f LEFT JOIN flights p ON p.tail = f.tail AND p.day = f.day AND p.clock < f.clock
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.clock DESC NULLS LAST, p.late_in DESC NULLS LAST) = 1
)
SELECT origin, count(*) AS flights, count(*) FILTER (turned) AS turns, count(*) FILTER (inbound) AS late_inbound,
       count(*) FILTER (knocked) AS knock_on, coalesce(sum(minutes) FILTER (knocked), 0.0) AS knock_on_minutes
FROM turns GROUP BY origin
"""


def audited_sql(column: str, source: str, read: str, fraction: str = "false") -> str:
    """The audit of one column; ``read`` is null where the value can't be read."""
    lost = f"trim({source}) <> '' AND {read} IS NULL"
    return f"""
SELECT source_file, '{column}' AS column_name, count(*) AS file_rows,
       count(*) FILTER ({source} IS NULL OR trim({source}) = '') AS missing, count(*) FILTER ({lost}) AS unreadable,
       count(*) FILTER ({fraction}) AS truncated, min({source}) FILTER ({lost}) AS example
FROM flight_records GROUP BY source_file"""


AUDIT_HISTORY_VALUES_SQL = " UNION ALL ".join([
    audited_sql("FlightDate", "FlightDate", "CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                                            "THEN TRY_CAST(FlightDate AS DATE) END"),
    *[audited_sql(column, source, whole(source), f"{num(source)} <> {whole(source)}") for column, source in {
        "Year": "Year", "Quarter": "Quarter", "Month": "Month", "DayOfMonth": "DayofMonth", "DayOfWeek": "DayOfWeek",
        "Cancelled": "Cancelled", "Diverted": "Diverted"}.items()],
    *[audited_sql(column, column, num(column)) for column in [
        "DepDelay", "DepDel15", "ArrDelay", "ArrDel15", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay",
        "SecurityDelay", "LateAircraftDelay"]],
])
