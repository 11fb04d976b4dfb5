"""Independent SQL (DuckDB dialect) for the outlook queries, used by the tests.

These are deliberately brute force: every request is joined to the raw scored
flights level by level, so they check the grouping-set design of
``tarmac.operators.outlook`` against a direct statement of each result.
"""

from __future__ import annotations

LOAD_PREDICTIONS_SQL = """
SELECT FlightDate, Reporting_Airline, Origin, Dest, DepTimeBlk, delay_probability, actual_delayed FROM delay_scores
"""

OUTLOOK_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p, avg(actual_delayed) AS a,
       CAST(count(DISTINCT Origin) AS BIGINT) AS airports, CAST(count(DISTINCT Reporting_Airline) AS BIGINT) AS airlines,
       min(FlightDate) AS d0, max(FlightDate) AS d1
FROM delay_scores
"""

SEGMENT_STATS_SQL = """
SELECT r.request_id, CAST(count(s.Origin) AS BIGINT) AS n, avg(s.delay_probability) AS p,
       avg(s.actual_delayed) AS a
FROM outlook_requests r LEFT JOIN delay_scores s
  ON s.Origin = r.origin AND s.Dest = r.dest AND s.DepTimeBlk = r.block
 AND (r.airline IS NULL OR r.airline = '' OR s.Reporting_Airline = r.airline)
 AND (r.dow IS NULL OR isodow(s.FlightDate) = r.dow)
GROUP BY r.request_id
"""


def delay_outlook_sql(min_sample: int = 30, scores: str = "delay_scores") -> str:
    return f"""
WITH lv(level, label) AS (VALUES
  (1, 'this airline on this route at this time'), (2, 'this route at this time'), (3, 'this route'),
  (4, 'this airport at this time'), (5, 'this airport')),
cand AS (
  SELECT r.*, lv.level, lv.label FROM outlook_requests r, lv
  WHERE lv.level <> 1 OR (r.airline IS NOT NULL AND r.airline <> '')),
stats AS (
  SELECT c.request_id, c.level, c.label, count(s.Origin) AS n, avg(s.delay_probability) AS p,
         avg(s.actual_delayed) AS a
  FROM cand c LEFT JOIN {scores} s
    ON s.Origin = c.origin
   AND (c.level > 3 OR s.Dest = c.dest)
   AND (c.level IN (3, 5) OR s.DepTimeBlk = c.block)
   AND (c.level <> 1 OR s.Reporting_Airline = c.airline)
   AND (c.dow IS NULL OR isodow(s.FlightDate) = c.dow)
  GROUP BY c.request_id, c.level, c.label),
chosen AS (
  SELECT request_id,
         coalesce(min(level) FILTER (WHERE n >= {min_sample}), max(level) FILTER (WHERE n > 0)) AS lvl,
         min(level) AS first_level
  FROM stats GROUP BY request_id)
SELECT r.request_id, r.origin, r.dest, r.block, r.airline, r.dow, s.level, s.label,
       CAST(s.n AS BIGINT) AS n, s.p, s.a, s.level = ch.first_level AS exact
FROM outlook_requests r JOIN chosen ch ON ch.request_id = r.request_id
LEFT JOIN stats s ON s.request_id = r.request_id AND s.level = ch.lvl
"""


DELAY_OUTLOOK_SQL = delay_outlook_sql()

OUTLOOK_REPORT_SQL = f"""
WITH o AS ({DELAY_OUTLOOK_SQL}), overall AS (SELECT avg(delay_probability) AS pp FROM delay_scores)
SELECT o.*,
       CASE WHEN o.p IS NULL THEN NULL WHEN o.p < 0.20 THEN 'Low risk' WHEN o.p < 0.35 THEN 'Moderate risk'
            ELSE 'High risk' END AS risk,
       (o.p - overall.pp) * 100 AS diff_points,
       CASE WHEN o.p IS NULL THEN NULL WHEN (o.p - overall.pp) * 100 >= 0 THEN 'above' ELSE 'below' END AS direction,
       CAST(round_even(o.p * 100, 0) AS INTEGER) AS late_per_100,
       CASE WHEN o.airline IS NOT NULL THEN coalesce(c.name, o.airline) || ' (' || o.airline || ')' END
         AS airline_label
FROM o CROSS JOIN overall LEFT JOIN carriers c ON c.code = o.airline
"""

OUTLOOK_CHOICES_SQL = """
SELECT field, value FROM (
  SELECT DISTINCT 1 AS i, 'Origin' AS field, Origin AS value FROM delay_scores UNION ALL
  SELECT DISTINCT 2, 'Dest', Dest FROM delay_scores UNION ALL
  SELECT DISTINCT 3, 'Reporting_Airline', Reporting_Airline FROM delay_scores UNION ALL
  SELECT DISTINCT 4, 'DepTimeBlk', DepTimeBlk FROM delay_scores)
ORDER BY i, value ASC NULLS LAST
"""

BLOCK_CURVE_SQL = """
SELECT Origin, Dest, DepTimeBlk AS b, CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p
FROM delay_scores GROUP BY Origin, Dest, DepTimeBlk HAVING count(*) >= 10 ORDER BY Origin, Dest, b
"""

DAY_CURVE_SQL = """
WITH route_curve AS (
  SELECT r.request_id, s.DepTimeBlk AS b, count(*) AS n, avg(s.delay_probability) AS p
  FROM outlook_requests r JOIN delay_scores s
    ON s.Origin = r.origin AND s.Dest = r.dest AND (r.dow IS NULL OR isodow(s.FlightDate) = r.dow)
  GROUP BY r.request_id, s.DepTimeBlk HAVING count(*) >= 10),
strong AS (SELECT request_id FROM route_curve GROUP BY request_id HAVING count(*) >= 3),
origin_curve AS (
  SELECT r.request_id, s.DepTimeBlk AS b, count(*) AS n, avg(s.delay_probability) AS p
  FROM outlook_requests r JOIN delay_scores s
    ON s.Origin = r.origin AND (r.dow IS NULL OR isodow(s.FlightDate) = r.dow)
  WHERE r.request_id NOT IN (SELECT request_id FROM strong)
  GROUP BY r.request_id, s.DepTimeBlk HAVING count(*) >= 10)
SELECT c.request_id, 'route' AS scope, c.b, CAST(c.n AS BIGINT) AS n, c.p, c.b = r.block AS selected
FROM route_curve c JOIN outlook_requests r USING (request_id) WHERE c.request_id IN (SELECT request_id FROM strong)
UNION ALL
SELECT c.request_id, 'origin', c.b, CAST(c.n AS BIGINT), c.p, c.b = r.block
FROM origin_curve c JOIN outlook_requests r USING (request_id)
"""

OUTLOOK_BY_BLOCK_SQL = """
SELECT DepTimeBlk AS b, CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p
FROM delay_scores GROUP BY DepTimeBlk ORDER BY b
"""

OUTLOOK_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(FlightDate) AS INTEGER) AS d,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(FlightDate)] AS day_name,
       CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p
FROM delay_scores GROUP BY 1, 2 ORDER BY d
"""


def outlook_by_airline_sql(min_n: int = 5000) -> str:
    return f"""
SELECT a.c, a.n, a.p, CASE WHEN a.c IS NOT NULL THEN coalesce(k.name, a.c) || ' (' || a.c || ')' END AS label
FROM (SELECT Reporting_Airline AS c, CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p
      FROM delay_scores GROUP BY Reporting_Airline HAVING count(*) >= {min_n}) a
LEFT JOIN carriers k ON k.code = a.c ORDER BY a.p
"""


OUTLOOK_BY_AIRLINE_SQL = outlook_by_airline_sql()

OUTLOOK_KPI_TREND_SQL = """
SELECT day, CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p, avg(actual_delayed) AS a,
       count(DISTINCT Origin) AS airports, count(DISTINCT Reporting_Airline) AS airlines,
       count(DISTINCT CASE WHEN Origin IS NOT NULL AND Dest IS NOT NULL THEN {'o': Origin, 'd': Dest} END) AS routes
FROM (SELECT DISTINCT FlightDate AS day FROM delay_scores) JOIN delay_scores ON FlightDate BETWEEN day - 27 AND day
GROUP BY day
"""

OUTLOOK_HEATMAP_SQL = """
SELECT CAST(isodow(FlightDate) AS INTEGER) AS d, DepTimeBlk AS b, avg(delay_probability) AS p
FROM delay_scores GROUP BY 1, 2
"""

BUSIEST_AIRPORTS_SQL = """
SELECT Origin, n, p FROM (
  SELECT Origin, CAST(count(*) AS BIGINT) AS n, avg(delay_probability) AS p
  FROM delay_scores GROUP BY Origin ORDER BY n DESC, Origin LIMIT 12)
ORDER BY p, Origin
"""

AIRLINE_LABELS_SQL = """
SELECT d.code, coalesce(c.name, d.code) AS name, coalesce(c.name, d.code) || ' (' || d.code || ')' AS label
FROM (SELECT DISTINCT Reporting_Airline AS code FROM delay_scores WHERE Reporting_Airline IS NOT NULL) d
LEFT JOIN carriers c ON c.code = d.code ORDER BY d.code
"""
