"""Independent SQL (DuckDB dialect) for the live queries, used by the tests.

The event JSON is decoded with DuckDB's own JSON functions and explicit type
checks, independently of Spark's ``from_json``.
"""

from __future__ import annotations

from tarmac.plans.history_sql import round_sql


def _text(f: str) -> str:
    return f"CASE WHEN json_type(v, '$.{f}') = 'VARCHAR' THEN json_extract_string(v, '$.{f}') END"


def _double(f: str) -> str:
    d = f"TRY_CAST(json_extract(v, '$.{f}') AS DOUBLE)"
    return (f"CASE WHEN json_type(v, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite({d}) "
            f"THEN {d} END")


_INT = ("CASE WHEN json_type(v, '$.cancelled') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(json_extract(v, '$.cancelled') AS INTEGER) END")

def _decode_sql(carry: str = "") -> str:
    """Decoded messages; ``carry`` is extra leading select items from the message row."""
    return f"""
WITH m AS (
  SELECT {carry}topic, kafka_partition, kafka_offset,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS v
  FROM flight_messages)
SELECT {"batch_time, " if carry else ""}topic, kafka_partition, kafka_offset,
       {_text('event_time')} AS event_time, {_text('flight_date')} AS flight_date, {_text('airline')} AS airline,
       {_text('origin')} AS origin, {_text('dest')} AS dest, {_text('dep_time_blk')} AS dep_time_blk,
       {_double('dep_delay')} AS dep_delay, {_double('arr_delay')} AS arr_delay, {_INT} AS cancelled,
       {_text('cancellation_code')} AS cancellation_code, {_double('distance')} AS distance
FROM m
"""


DECODE_FLIGHT_EVENTS_SQL = _decode_sql()


def live_sql(carry: str = "", lead: str = "") -> str:
    """Live rows; ``lead`` names columns of the message that come first."""
    return f"""
WITH d AS ({_decode_sql(carry)}),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          AND CAST(substr(event_time, 12, 2) AS INTEGER) < 24
         THEN TRY_CAST(event_time AS TIMESTAMP) END AS et,
    CASE WHEN regexp_full_match(flight_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(flight_date AS DATE) END AS fd
  FROM d)
SELECT {lead}{"batch_time, " if carry else ""}et AS event_time, fd AS flight_date,
       CASE WHEN trim(airline) IS NULL OR trim(airline) = '' THEN 'UNKNOWN' ELSE trim(airline) END AS airline,
       origin, dest, concat_ws('-', origin, dest) AS route, dep_time_blk, dep_delay, arr_delay,
       coalesce(cancelled, 0) AS cancelled, coalesce(cancellation_code, '') AS cancellation_code, distance,
       CASE WHEN coalesce(cancelled, 0) = 1 THEN 'Cancelled' WHEN dep_delay >= 60 THEN 'Severe delay'
            WHEN dep_delay >= 15 THEN 'Delayed' ELSE 'On time' END AS delay_category
FROM t WHERE et IS NOT NULL AND fd IS NOT NULL
"""


LIVE_FLIGHTS_SQL = live_sql()

_LIVE = f"WITH live AS ({LIVE_FLIGHTS_SQL}), a AS (SELECT max(event_time) AS as_of FROM live)"


def _in(minutes: int) -> str:
    return f"event_time BETWEEN (SELECT as_of FROM a) - INTERVAL {minutes} MINUTE AND (SELECT as_of FROM a)"


_LATE = "cancelled = 0 AND delay_category IN ('Delayed', 'Severe delay')"

LIVE_FLIGHT_COUNT_SQL = f"{_LIVE} SELECT CAST(count(*) AS BIGINT) AS flights FROM live WHERE {_in(5)}"
LIVE_DELAYED_COUNT_SQL = (f"{_LIVE} SELECT CAST(count(*) FILTER (WHERE arr_delay > 15) AS BIGINT) AS delayed_flights "
                          f"FROM live WHERE {_in(30)}")
LIVE_DELAY_RATE_SQL = f"""{_LIVE}
SELECT {round_sql(f'100 * count(*) FILTER (WHERE {_LATE})', 'count(*) FILTER (WHERE cancelled = 0)', 1, True)}
       AS delay_rate
FROM live WHERE {_in(5)}"""
LIVE_CANCELLATION_RATE_SQL = f"""{_LIVE}
SELECT {round_sql('100 * count(*) FILTER (WHERE cancelled = 1)', 'count(*)', 2, True)} AS cancellation_rate
FROM live WHERE {_in(30)}"""
LIVE_MONITOR_SNAPSHOT_SQL = f"""
WITH c AS ({LIVE_FLIGHT_COUNT_SQL}), dl AS ({LIVE_DELAYED_COUNT_SQL}), r AS ({LIVE_DELAY_RATE_SQL}),
     x AS ({LIVE_CANCELLATION_RATE_SQL}), a AS (SELECT max(event_time) AS as_of FROM ({LIVE_FLIGHTS_SQL}))
SELECT a.as_of, c.flights, dl.delayed_flights, r.delay_rate, x.cancellation_rate FROM a, c, dl, r, x
"""
SEVERITY_GAUGES_SQL = f"""
WITH s AS ({LIVE_MONITOR_SNAPSHOT_SQL})
SELECT delay_rate, CAST(CASE WHEN delay_rate IS NULL THEN NULL WHEN delay_rate >= 40 THEN 3 WHEN delay_rate >= 30 THEN 2
                        WHEN delay_rate >= 20 THEN 1 ELSE 0 END AS INTEGER) AS delay_band,
       cancellation_rate,
       CAST(CASE WHEN cancellation_rate IS NULL THEN NULL WHEN cancellation_rate >= 50 THEN 3
                 WHEN cancellation_rate >= 30 THEN 2 WHEN cancellation_rate >= 10 THEN 1 ELSE 0 END AS INTEGER)
         AS cancellation_band
FROM s
"""
LIVE_STATUS_DISTRIBUTION_SQL = f"""{_LIVE}
SELECT status, flights, 100.0 * flights / sum(flights) OVER () AS pct FROM (
  SELECT CASE WHEN cancelled = 1 THEN 'Cancelled' ELSE delay_category END AS status,
         CAST(count(*) AS BIGINT) AS flights
  FROM live WHERE {_in(30)} GROUP BY 1)
"""
LIVE_AVG_ARR_DELAY_BY_AIRLINE_SQL = f"""{_LIVE}
SELECT airline, {round_sql('sum(CAST(arr_delay AS DECIMAL(18,6)))', 'count(*)', 2, True, 6)} AS avg_arr_delay
FROM live WHERE arr_delay IS NOT NULL AND airline IS NOT NULL AND airline <> '' GROUP BY airline
"""
LIVE_CANCELLATION_RATE_BY_AIRLINE_SQL = f"""{_LIVE}
SELECT airline, CAST(count(*) AS BIGINT) AS flights,
       {round_sql('100 * count(*) FILTER (WHERE cancelled = 1)', 'count(*)', 2, True)} AS cancellation_rate
FROM live WHERE {_in(30)} AND airline IS NOT NULL AND airline <> '' GROUP BY airline
"""
LIVE_VOLUME_SQL = f"""{_LIVE}
SELECT make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 * 1000000 AS BIGINT)) AS time,
       CAST(count(*) AS BIGINT) AS flights
FROM live WHERE {_in(30)} GROUP BY 1 ORDER BY 1
"""
LATEST_EVENTS_SQL = f"""{_LIVE}
SELECT event_time, airline, origin, dest, dep_delay, arr_delay, cancelled, delay_category
FROM live WHERE {_in(30)}
ORDER BY event_time DESC, airline NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST, dep_delay NULLS FIRST,
         arr_delay NULLS FIRST, cancelled NULLS FIRST, delay_category NULLS FIRST
LIMIT 50
"""
EXPIRE_LIVE_SQL = f"{_LIVE} SELECT * FROM live WHERE event_time + INTERVAL 1 DAY > (SELECT as_of FROM a)"


_BATCH = "make_timestamp(CAST((floor(epoch(ingest_time) / 5) * 5 + 5) * 1000000 AS BIGINT))"

def _live_with_batch() -> str:
    """The live rows with the stand-in batch of their message."""
    return live_sql(f"{_BATCH} AS batch_time, ")


LIVE_AIRLINE_COUNTERS_SQL = f"""
SELECT batch_time, airline, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE arr_delay > 15) AS BIGINT) AS delayed_flights,
       CAST(count(arr_delay) AS BIGINT) AS flights_with_arr_delay,
       CAST(sum(cancelled) AS BIGINT) AS cancelled_flights,
       CAST(coalesce(sum(CAST(dep_delay AS DECIMAL(18,6))), 0) AS DOUBLE) AS total_dep_delay
FROM ({_live_with_batch()}) WHERE airline <> 'UNKNOWN' GROUP BY batch_time, airline
"""

BATCH_AUDIT_SQL = f"""
WITH m AS (SELECT {_BATCH} AS batch_time, count(*) AS kafka_records FROM flight_messages GROUP BY 1),
l AS (SELECT batch_time, count(*) AS valid_flights FROM ({_live_with_batch()}) GROUP BY 1),
c AS (SELECT batch_time, count(*) AS airline_stat_rows FROM ({LIVE_AIRLINE_COUNTERS_SQL}) GROUP BY 1)
SELECT m.batch_time, CAST(m.kafka_records AS BIGINT) AS kafka_records,
       CAST(coalesce(l.valid_flights, 0) AS BIGINT) AS valid_flights,
       CAST(coalesce(c.airline_stat_rows, 0) AS BIGINT) AS airline_stat_rows
FROM m LEFT JOIN l USING (batch_time) LEFT JOIN c USING (batch_time)
"""

LIVE_DELAY_RATE_BY_AIRLINE_SQL = f"""
WITH c AS ({LIVE_AIRLINE_COUNTERS_SQL}), a AS (SELECT max(batch_time) AS as_of FROM c)
SELECT airline, {round_sql('100 * sum(delayed_flights)', 'sum(flights)', 1, True)} AS delay_rate
FROM c WHERE batch_time BETWEEN (SELECT as_of FROM a) - INTERVAL 30 MINUTE AND (SELECT as_of FROM a)
GROUP BY airline
"""

_TICK_COUNTS = f"""
  SELECT tick, count(*) AS n, count(*) FILTER (WHERE cancelled = 0) AS ops,
         count(*) FILTER (WHERE {_LATE}) AS late
  FROM (SELECT l.*, make_timestamp(CAST((floor(epoch(event_time) / 60) + k) * 60 * 1000000 AS BIGINT)) AS tick
        FROM live l, range(1, 6) r(k))
  GROUP BY tick"""

ROLLING_DELAY_RATE_SQL = f"""
WITH live AS ({LIVE_FLIGHTS_SQL}), t AS ({_TICK_COUNTS})
SELECT tick, {round_sql('100 * late', 'ops', 1, True)} AS delay_rate FROM t
"""

DELAY_ALERT_SQL = f"""
WITH live AS ({LIVE_FLIGHTS_SQL}), t AS ({_TICK_COUNTS}),
r AS (SELECT tick, {round_sql('100 * late', 'ops', 1, True)} AS delay_rate FROM t),
span AS (SELECT (floor(epoch(min(event_time)) / 60) + 1) * 60 AS lo, floor(epoch(max(event_time)) / 60) * 60 AS hi
         FROM live),
ticks AS (SELECT make_timestamp(CAST(s * 1000000 AS BIGINT)) AS tick
          FROM span, generate_series(CAST(lo AS BIGINT), CAST(hi AS BIGINT), 60) g(s)),
e AS (SELECT ticks.tick, r.delay_rate, lag(r.delay_rate) OVER (ORDER BY ticks.tick) AS prev
      FROM ticks LEFT JOIN r USING (tick))
SELECT tick, delay_rate,
       CASE WHEN delay_rate IS NULL THEN 'NoData' WHEN delay_rate <= 35 THEN 'Normal'
            WHEN prev > 35 THEN 'Alerting' ELSE 'Pending' END AS state
FROM e ORDER BY tick
"""

VOLUME_STREAM_SQL = f"""
WITH live AS ({LIVE_FLIGHTS_SQL})
SELECT make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((floor(epoch(event_time) / 10) * 10 + 10) * 1000000 AS BIGINT)) AS window_end,
       CAST(count(*) AS BIGINT) AS flights
FROM live GROUP BY 1, 2
"""

FAN_OUT_BATCH_SQL = f"""
SELECT batch_time, valid_flights AS live_rows, airline_stat_rows AS counter_rows FROM ({BATCH_AUDIT_SQL})
"""
LIVE_STREAM_SQL = LIVE_FLIGHTS_SQL
DELAY_ALERT_STREAM_SQL = DELAY_ALERT_SQL

EXPIRE_LIVE_COUNTERS_SQL = f"""
WITH c AS ({LIVE_AIRLINE_COUNTERS_SQL})
SELECT * FROM c WHERE batch_time + INTERVAL 1 DAY > (SELECT max(batch_time) FROM c)
"""
