"""DuckDB statements that state what the jobs return, over the input tables as views.

They serve as independent checks of the Spark jobs: the tests run both and
compare the results as multisets. Shared steps are spelled once as CTE text.
"""

# Characters trimmed from formula codes and names: space, tab, LF, CR, FF, VT.
TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Newest run per landing key, normalised formulas, one reading per station, formula and instant.
def clean_readings_cte(source: str) -> str:
    return CLEAN_READINGS_TEMPLATE.replace("landed_records", source)


CLEAN_READINGS_TEMPLATE = f"""
runs AS (
  SELECT partition_key, station_number, run_id,
         row_number() OVER (PARTITION BY partition_key, station_number
                            ORDER BY max(fetched_at) DESC, run_id DESC) AS rn
  FROM landed_records GROUP BY partition_key, station_number, run_id),
cur AS (
  SELECT l.* FROM landed_records l JOIN runs r USING (partition_key, station_number, run_id)
  WHERE r.rn = 1),
norm AS (
  SELECT * REPLACE (nullif(upper(trim(formula, {TRIM_CHARS})), '') AS formula) FROM cur),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_number, formula, timestamp_measured
                               ORDER BY fetched_at DESC, value DESC NULLS LAST,
                                        run_id DESC, partition_key DESC) AS pick
  FROM norm WHERE formula IS NOT NULL),
clean AS (
  SELECT CAST(timezone('Europe/Amsterdam', timestamp_measured) AS DATE) AS measurement_date,
         station_number, formula, timestamp_measured, value, fetched_at, run_id, partition_key
  FROM ranked WHERE pick = 1)
"""

CLEAN_READINGS_CTE = CLEAN_READINGS_TEMPLATE

DAILY_AVERAGE_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT measurement_date, station_number, formula, avg(value) AS avg_value, count(value) AS n_value
FROM clean GROUP BY ALL
"""

DAILY_AVERAGE_FOR_DAY_RANGE_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT measurement_date, station_number, formula, avg(value) AS avg_value, count(value) AS n_value
FROM clean WHERE measurement_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY ALL
"""

# Length in hours of a local day, as a template over the day's expression.
DAY_HOURS = ("CAST((epoch(timezone('Europe/Amsterdam', CAST({day} + 1 AS TIMESTAMP))) "
             "- epoch(timezone('Europe/Amsterdam', CAST({day} AS TIMESTAMP)))) / 3600 AS INTEGER)")

STATION_DAY_COVERAGE_SQL = f"""
WITH {CLEAN_READINGS_CTE},
c AS (
  SELECT measurement_date, station_number, formula,
         CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN floor(epoch(timestamp_measured) / 3600) END) AS INTEGER) AS n_hours
  FROM clean GROUP BY ALL)
SELECT measurement_date, station_number, formula, n_hours,
       {DAY_HOURS.format(day='measurement_date')} AS day_hours,
       n_hours / {DAY_HOURS.format(day='measurement_date')} AS coverage
FROM c
"""

ESTIMATE_MISSING_DAYS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
means AS (
  SELECT measurement_date, station_number, formula, avg(value) AS mean
  FROM clean WHERE value IS NOT NULL GROUP BY ALL),
days AS (
  SELECT CAST(unnest(generate_series(DATE '2024-10-20', DATE '2025-04-19', INTERVAL 1 DAY)) AS DATE) AS measurement_date),
expected AS (
  SELECT DISTINCT measurement_date, station_number, formula
  FROM (SELECT *, unnest(components) AS formula FROM stations) s
  JOIN days ON measurement_date >= opened_on AND (closed_on IS NULL OR measurement_date <= closed_on)
  WHERE formula IS NOT NULL),
gaps AS (SELECT * FROM expected ANTI JOIN means USING (measurement_date, station_number, formula)),
distances AS (
  SELECT a.station_number, b.station_number AS neighbour,
         6371 * 2 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
  FROM stations a JOIN stations b ON a.station_number <> b.station_number)
SELECT g.measurement_date, g.station_number, g.formula, count(m.mean) AS n_neighbours,
       sum(m.mean / pow(greatest(km, 0.1), 2)) / sum(CASE WHEN m.mean IS NOT NULL THEN 1 / pow(greatest(km, 0.1), 2) END) AS est_value
FROM gaps g
LEFT JOIN distances d ON d.station_number = g.station_number AND km <= 25
LEFT JOIN means m ON m.station_number = neighbour AND m.measurement_date = g.measurement_date AND m.formula = g.formula
GROUP BY ALL
"""

INCOMPLETE_STATION_DAYS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
measured AS (
  SELECT measurement_date, station_number, formula,
         CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN floor(epoch(timestamp_measured) / 3600) END) AS INTEGER) AS n_hours
  FROM clean GROUP BY ALL),
station_days AS (SELECT DISTINCT measurement_date, station_number FROM clean),
expected AS (
  SELECT DISTINCT sd.measurement_date, sd.station_number, unnest(s.components) AS formula
  FROM station_days sd JOIN stations s USING (station_number)),
j AS (
  SELECT e.measurement_date, e.station_number, e.formula, coalesce(m.n_hours, 0) AS n_hours,
         {DAY_HOURS.format(day='e.measurement_date')} AS day_hours
  FROM expected e LEFT JOIN measured m USING (measurement_date, station_number, formula))
SELECT measurement_date, station_number, formula, n_hours, day_hours, n_hours / day_hours AS coverage
FROM j WHERE n_hours / day_hours < 0.75
"""

DAILY_COMPONENT_STATS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT measurement_date, formula,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN station_number END) AS n_stations,
       count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, stddev_samp(value) AS stddev_value
FROM clean GROUP BY ALL
"""

PIVOT_COMPONENTS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT measurement_date, station_number,
       avg(value) FILTER (WHERE formula = 'PM10') AS pm10, avg(value) FILTER (WHERE formula = 'PM25') AS pm25,
       avg(value) FILTER (WHERE formula = 'NO2') AS no2, avg(value) FILTER (WHERE formula = 'O3') AS o3,
       avg(value) FILTER (WHERE formula = 'NO') AS no, avg(value) FILTER (WHERE formula = 'SO2') AS so2,
       avg(value) FILTER (WHERE formula = 'CO') AS co, avg(value) FILTER (WHERE formula = 'NH3') AS nh3
FROM clean GROUP BY ALL
"""

HOURLY_AVERAGE_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT station_number, formula, to_timestamp(floor(epoch(timestamp_measured) / 3600) * 3600) AS hour_start,
       avg(value) AS avg_value, count(value) AS n_value
FROM clean GROUP BY ALL
"""

ENRICH_WITH_STATIONS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT c.measurement_date, c.station_number, c.formula, c.timestamp_measured, c.value,
       s.station_code, trim(s.name, {TRIM_CHARS}) AS station_name, s.network, s.station_type, s.municipality
FROM clean c LEFT JOIN stations s USING (station_number)
"""

CONSOLIDATE_READINGS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT measurement_date, station_number, formula, timestamp_measured, value, partition_key, run_id FROM clean
"""

LATEST_FETCH_PER_KEY_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT partition_key, station_number, formula, timestamp_measured, value, run_id, fetched_at FROM cur
"""

# One row per request_id, with outcome, record count and success flag.
REQUESTS_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM api_responses),
judged AS (
  SELECT *, CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                 THEN json_array_length(body) END AS n_records
  FROM req),
outs AS (
  SELECT *, CASE WHEN status_code IS NULL THEN 'timeout' WHEN status_code <> 200 THEN 'http_error'
                 WHEN n_records IS NULL THEN 'bad_body' WHEN n_records = 0 THEN 'empty' ELSE 'ok' END AS outcome,
            n_records IS NOT NULL AS succeeded
  FROM judged),
finals AS (
  SELECT *, row_number() OVER (PARTITION BY partition_key, station_number
                               ORDER BY requested_at DESC, request_id DESC) AS rn,
            count(*) OVER (PARTITION BY partition_key, station_number) AS n_attempts,
            bool_or(succeeded) OVER (PARTITION BY partition_key, station_number) AS ever_succeeded
  FROM outs)
"""

FETCH_FAILURE_SPLIT_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, partition_key, station_number, attempt, status_code, outcome,
       CAST(n_records AS INTEGER) AS n_records
FROM outs
"""

FINAL_ATTEMPT_PER_KEY_SQL = f"""
WITH {REQUESTS_CTE}
SELECT partition_key, station_number, request_id, run_id, requested_at, status_code, succeeded,
       n_attempts, ever_succeeded
FROM finals WHERE rn = 1
"""

GRID_CTE = """
grid AS (
  SELECT strftime(d, '%Y-%m-%d') AS partition_key, s.station_number, s.network
  FROM generate_series(TIMESTAMP '2024-10-20', TIMESTAMP '2025-04-19', INTERVAL 1 DAY) g(d), stations s)
"""

PARTITION_GRID_SQL = f"WITH {GRID_CTE} SELECT partition_key, station_number, network FROM grid"

KEY_STATUS_GRID_SQL = f"""
WITH {REQUESTS_CTE}, {GRID_CTE},
landed AS (SELECT DISTINCT partition_key, station_number FROM landed_records),
k AS (
  SELECT partition_key, station_number,
         bool_or(succeeded AND n_records > 0) AS ever_records,
         bool_or(succeeded AND n_records = 0) AS ever_empty
  FROM outs GROUP BY ALL)
SELECT g.partition_key, g.station_number,
       CASE WHEN l.partition_key IS NOT NULL OR coalesce(k.ever_records, false) THEN 'landed'
            WHEN coalesce(k.ever_empty, false) THEN 'empty'
            WHEN k.partition_key IS NOT NULL THEN 'failed'
            ELSE 'never_requested' END AS status
FROM grid g
LEFT JOIN landed l USING (partition_key, station_number)
LEFT JOIN k USING (partition_key, station_number)
"""

MISSING_PARTITIONS_SQL = f"""
WITH {REQUESTS_CTE}, {GRID_CTE},
covered AS (
  SELECT partition_key, station_number FROM landed_records
  UNION SELECT partition_key, station_number FROM outs WHERE succeeded),
last AS (SELECT partition_key, station_number, status_code, n_attempts FROM finals WHERE rn = 1)
SELECT g.partition_key, g.station_number, coalesce(l.n_attempts, 0) AS n_attempts, l.status_code AS last_status
FROM grid g
LEFT JOIN last l USING (partition_key, station_number)
WHERE (g.partition_key, g.station_number) NOT IN (SELECT (partition_key, station_number) FROM covered)
"""

STATION_FAILURE_RATES_SQL = f"""
WITH {REQUESTS_CTE},
r AS (SELECT station_number, count(*) AS n_requests, count(*) FILTER (WHERE NOT succeeded) AS n_failed,
             count(DISTINCT partition_key) AS n_keys FROM outs GROUP BY ALL),
f AS (SELECT station_number, count(*) FILTER (WHERE NOT succeeded) AS n_keys_failed
      FROM finals WHERE rn = 1 GROUP BY ALL)
SELECT station_number, n_requests, n_failed, n_failed / n_requests AS failure_rate, n_keys, n_keys_failed
FROM r JOIN f USING (station_number)
"""

DAILY_FETCH_SUMMARY_SQL = f"""
WITH {REQUESTS_CTE},
f AS (SELECT * FROM finals WHERE rn = 1)
SELECT partition_key, count(*) AS n_keys,
       count(*) FILTER (WHERE succeeded AND n_records > 0) AS n_ok,
       count(*) FILTER (WHERE succeeded AND n_records = 0) AS n_empty,
       count(*) FILTER (WHERE NOT succeeded) AS n_failed,
       sum(n_attempts) AS n_requests
FROM f GROUP BY ALL
"""

BACKFILL_PROGRESS_SQL = f"""
WITH {REQUESTS_CTE},
k AS (SELECT backfill_id, partition_key, station_number, bool_or(succeeded) AS ok
      FROM outs WHERE backfill_id IS NOT NULL GROUP BY ALL),
kk AS (SELECT backfill_id, count(*) AS n_keys, count(*) FILTER (WHERE ok) AS n_keys_ok FROM k GROUP BY ALL),
r AS (SELECT backfill_id, count(*) AS n_requests, min(requested_at) AS first_requested_at,
             max(requested_at) AS last_requested_at, min(partition_key) AS first_day, max(partition_key) AS last_day
      FROM outs WHERE backfill_id IS NOT NULL GROUP BY ALL)
SELECT backfill_id, n_keys, n_keys_ok, n_keys - n_keys_ok AS n_keys_failed, n_requests,
       first_requested_at, last_requested_at, first_day, last_day
FROM kk JOIN r USING (backfill_id)
"""

REQUEST_BUDGET_CHECK_SQL = f"""
WITH {REQUESTS_CTE},
sc AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS backfill_id, request_id, requested_at FROM outs
  UNION ALL
  SELECT CASE WHEN backfill_id IS NULL THEN 'scheduled' ELSE 'backfill' END, backfill_id, request_id, requested_at
  FROM outs),
win AS (
  SELECT a.scope, a.backfill_id, a.request_id, count(*) AS c
  FROM sc a JOIN sc b ON a.scope = b.scope AND a.backfill_id IS NOT DISTINCT FROM b.backfill_id
   AND b.requested_at >= a.requested_at AND b.requested_at < a.requested_at + INTERVAL 5 MINUTE
  GROUP BY ALL)
SELECT scope, backfill_id, count(*) AS n_requests, max(c) AS max_in_window, max(c) > 100 AS over_budget
FROM win GROUP BY scope, backfill_id
"""

RETRY_OUTCOMES_SQL = f"""
WITH {REQUESTS_CTE},
c AS (SELECT attempt, status_code, count(*) AS n_requests FROM outs GROUP BY ALL)
SELECT attempt, status_code, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY attempt) AS share FROM c
"""

STATIONS_WITHOUT_DATA_SQL = f"""
WITH {REQUESTS_CTE}
SELECT s.station_number, s.network,
       (SELECT count(*) FROM outs o WHERE o.station_number = s.station_number) AS n_requests,
       (SELECT count(*) FROM outs o WHERE o.station_number = s.station_number
         AND (o.status_code IS NULL OR o.status_code <> 200)) AS n_failed
FROM stations s
WHERE s.station_number NOT IN (SELECT station_number FROM landed_records)
  AND s.station_number NOT IN (SELECT station_number FROM outs WHERE succeeded AND n_records > 0)
"""

# One row per element of every succeeded response, typed.
ELEMENTS_CTE = f"""
{REQUESTS_CTE},
elems AS (
  SELECT request_id, partition_key, station_number AS key_station, run_id, requested_at,
         unnest(from_json(body, '[{{"station_number": "BIGINT", "formula": "VARCHAR", "value": "DOUBLE",
                                    "timestamp_measured": "VARCHAR", "unit": "VARCHAR"}}]')) AS e
  FROM outs WHERE succeeded)
"""

UNPACK_RECORDS_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT request_id, e.station_number AS station_number, e.formula AS formula,
       TRY_CAST(e.timestamp_measured AS TIMESTAMPTZ) AS timestamp_measured, e.value AS value, e.unit AS unit
FROM elems
"""

STAMP_PARTITION_KEY_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT request_id, partition_key, key_station AS station_number, e.station_number AS record_station_number,
       e.formula AS formula, TRY_CAST(e.timestamp_measured AS TIMESTAMPTZ) AS timestamp_measured,
       e.value AS value, e.station_number = key_station AS station_matches
FROM elems
"""

CONCAT_PARTITIONS_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT 'landing' AS source, partition_key, station_number, formula, timestamp_measured, value,
       CAST(NULL AS VARCHAR) AS unit, run_id, fetched_at
FROM landed_records
UNION ALL
SELECT 'response', partition_key, key_station, e.formula, TRY_CAST(e.timestamp_measured AS TIMESTAMPTZ),
       e.value, e.unit, run_id, requested_at
FROM elems
"""

PACK_RECORDS_SQL = """
SELECT partition_key, station_number, run_id, max(fetched_at) AS fetched_at,
       list({'formula': formula, 'timestamp_measured': timestamp_measured, 'value': value}
            ORDER BY timestamp_measured ASC NULLS FIRST, formula ASC NULLS FIRST, value ASC NULLS FIRST) AS records,
       CAST(count(*) AS INTEGER) AS n_records
FROM landed_records GROUP BY partition_key, station_number, run_id
"""

# Landing merge: newest successful fetch per key wins (response beats landed run on a tie).
LAND_API_RESPONSES_SQL = f"""
WITH {REQUESTS_CTE},
landable AS (
  SELECT * FROM outs o
  WHERE succeeded AND NOT EXISTS (
    SELECT 1 FROM (SELECT unnest(from_json(o.body, '[{{"timestamp_measured": "VARCHAR"}}]')) AS e) x
    WHERE TRY_CAST(x.e.timestamp_measured AS TIMESTAMPTZ) IS NULL)),
cand AS (
  SELECT DISTINCT partition_key, station_number, fetched_at AS t, 0 AS kind, run_id, CAST(NULL AS BIGINT) AS request_id
  FROM landed_records
  UNION ALL
  SELECT partition_key, station_number, requested_at, 1, run_id, request_id FROM landable),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_key, station_number
                                 ORDER BY t DESC, kind DESC, run_id DESC, request_id DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1)
SELECT l.partition_key, l.station_number, l.formula, l.timestamp_measured, l.value, l.run_id, l.fetched_at
FROM landed_records l JOIN win w
  ON l.partition_key = w.partition_key AND l.station_number = w.station_number AND w.kind = 0 AND l.run_id = w.run_id
UNION ALL
SELECT partition_key, station_number, e.formula, TRY_CAST(e.timestamp_measured AS TIMESTAMPTZ), e.value, run_id, requested_at
FROM (
  SELECT a.partition_key, a.station_number, a.run_id, a.requested_at,
         unnest(from_json(a.body, '[{{"formula": "VARCHAR", "value": "DOUBLE", "timestamp_measured": "VARCHAR"}}]')) AS e
  FROM landable a JOIN win w ON w.kind = 1 AND a.request_id = w.request_id)
"""

LANDING_WRITE_SQL = """
WITH batch AS (SELECT * FROM landed_records WHERE fetched_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
store AS (SELECT * FROM landed_records WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT * FROM store s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.partition_key = s.partition_key AND b.station_number = s.station_number)
UNION ALL SELECT * FROM batch
"""

LANDING_READ_SQL = """
SELECT l.* FROM landed_records l
WHERE l.station_number IN (SELECT station_number FROM stations)
  AND l.partition_key IN (SELECT strftime(d, '%Y-%m-%d')
                          FROM generate_series(TIMESTAMP '2024-10-20', TIMESTAMP '2025-04-19', INTERVAL 1 DAY) g(d))
"""

DAY_SLICE_SQL = "SELECT * FROM landed_records WHERE partition_key = '2024-11-07'"

DEDUP_LANDED_RECORDS_SQL = "SELECT DISTINCT * FROM landed_records"

LOCAL_DAY = "CAST(timezone('Europe/Amsterdam', timestamp_measured) AS DATE)"

LOCAL_MEASUREMENT_DAY_SQL = f"""
SELECT *, {LOCAL_DAY} AS measurement_date, partition_key = strftime({LOCAL_DAY}, '%Y-%m-%d') AS on_key_day
FROM landed_records
"""

LATE_RECORDS_SQL = f"""
SELECT *, {LOCAL_DAY} AS measurement_date,
       CAST(TRY_CAST(partition_key AS DATE) - {LOCAL_DAY} AS INTEGER) AS days_late
FROM landed_records WHERE partition_key <> strftime({LOCAL_DAY}, '%Y-%m-%d')
"""

VALIDATE_LANDED_RECORDS_SQL = f"""
SELECT l.*,
  CASE WHEN nullif(upper(trim(l.formula, {TRIM_CHARS})), '') IS NULL THEN 'null_formula'
       WHEN c.formula IS NULL THEN 'unknown_formula'
       WHEN l.station_number NOT IN (SELECT station_number FROM stations) THEN 'unknown_station'
       WHEN l.value > c.max_plausible THEN 'implausible_value' END AS reason
FROM landed_records l
LEFT JOIN components c ON c.formula = nullif(upper(trim(l.formula, {TRIM_CHARS})), '')
"""

NORMALIZE_FORMULA_SQL = f"""
WITH r AS (SELECT formula AS raw_formula, count(*) AS n_rows FROM landed_records GROUP BY ALL),
n AS (SELECT *, nullif(upper(trim(raw_formula, {TRIM_CHARS})), '') AS formula FROM r)
SELECT raw_formula, formula, formula IS NOT NULL AND formula IN (SELECT formula FROM components) AS known, n_rows FROM n
"""

RECORDS_OUTSIDE_SERVICE_SQL = f"""
SELECT * FROM (
  SELECT l.*, {LOCAL_DAY} AS measurement_date,
    CASE WHEN {LOCAL_DAY} < s.opened_on THEN 'before_opening'
         WHEN {LOCAL_DAY} > s.closed_on THEN 'after_closing' END AS issue
  FROM landed_records l JOIN stations s USING (station_number))
WHERE issue IS NOT NULL
"""

STATION_ACTIVITY_SQL = f"""
SELECT station_number, min({LOCAL_DAY}) AS first_day, max({LOCAL_DAY}) AS last_day,
       count(DISTINCT {LOCAL_DAY}) AS n_days, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM landed_records GROUP BY ALL
"""

LANDING_KEY_SIZES_SQL = """
WITH d AS (SELECT partition_key, station_number, count(*) AS n_distinct_rows
           FROM (SELECT DISTINCT * FROM landed_records) GROUP BY ALL)
SELECT partition_key, station_number, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
       any_value(d.n_distinct_rows) AS n_distinct_rows,
       count(*) / (SELECT count(*) FROM landed_records) AS share
FROM landed_records JOIN d USING (partition_key, station_number) GROUP BY partition_key, station_number
"""

# Visible load per table and day (latest snapshot), as of an optional per-table bound `upto`.
def content_cte(name: str, upto: str | None = None) -> str:
    bound = f"JOIN {upto} u USING (table_name) WHERE s.sequence_number <= u.upto_seq" if upto else ""
    return f"""
{name}_loads AS (
  SELECT table_name, partition_key, arg_max(load_id, sequence_number) AS load_id
  FROM snapshots s {bound} GROUP BY ALL),
{name} AS (
  SELECT w.* FROM warehouse_rows w
  WHERE EXISTS (SELECT 1 FROM {name}_loads l WHERE l.table_name = w.table_name AND l.load_id = w.load_id))
"""


MIDDLE_CTE = """
mid AS (
  SELECT s.table_name, s.sequence_number AS upto_seq, s.snapshot_id
  FROM snapshots s JOIN (SELECT table_name, greatest(1, floor(count(*) / 2)) AS m FROM snapshots GROUP BY ALL) n
    ON s.table_name = n.table_name AND s.sequence_number = n.m)
"""

CONTENT_COLS = "table_name, measurement_date, station_number, formula, timestamp_measured, value, unit"

TABLE_SCAN_SQL = f"WITH {content_cte('cur')} SELECT {CONTENT_COLS}, load_id FROM cur"

READ_AS_OF_SQL = f"""
WITH {MIDDLE_CTE}, {content_cte('old', 'mid')}
SELECT {CONTENT_COLS}, load_id, m.snapshot_id FROM old JOIN mid m USING (table_name)
"""

READ_AS_OF_TIME_SQL = f"""
WITH at_time AS (SELECT table_name, max(sequence_number) AS upto_seq FROM snapshots
            WHERE committed_at <= TIMESTAMPTZ '2025-01-31 00:00:00+00' GROUP BY ALL),
{content_cte('old', 'at_time')}
SELECT {CONTENT_COLS}, load_id FROM old
"""

LOAD_HISTORY_SQL = """
WITH sizes AS (
  SELECT s.snapshot_id,
         count(*) FILTER (WHERE d.added_records > 0) AS days_in_table,
         coalesce(sum(d.added_records), 0) AS rows_in_table
  FROM snapshots s
  JOIN (SELECT s2.snapshot_id AS at_id, arg_max(x.added_records, x.sequence_number) AS added_records
        FROM snapshots s2 JOIN snapshots x ON x.table_name = s2.table_name AND x.sequence_number <= s2.sequence_number
        GROUP BY s2.snapshot_id, x.partition_key) d ON d.at_id = s.snapshot_id
  GROUP BY s.snapshot_id)
SELECT table_name, sequence_number, snapshot_id, committed_at, operation, partition_key, run_id, added_records,
       days_in_table, rows_in_table
FROM snapshots JOIN sizes USING (snapshot_id)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH n AS (SELECT table_name, max(sequence_number) AS n FROM snapshots GROUP BY ALL),
oldv AS (SELECT table_name, greatest(1, n - 10) AS upto_seq FROM n),
newv AS (SELECT table_name, n AS upto_seq FROM n),
{content_cte('a', 'oldv')}, {content_cte('b', 'newv')},
ca AS (SELECT table_name, measurement_date, station_number, formula, timestamp_measured, value, unit, count(*) AS j
       FROM a GROUP BY ALL),
cb AS (SELECT table_name, measurement_date, station_number, formula, timestamp_measured, value, unit, count(*) AS k
       FROM b GROUP BY ALL),
net AS (
  SELECT coalesce(cb.table_name, ca.table_name) AS table_name,
         coalesce(cb.measurement_date, ca.measurement_date) AS measurement_date,
         coalesce(cb.station_number, ca.station_number) AS station_number,
         coalesce(cb.formula, ca.formula) AS formula,
         coalesce(cb.timestamp_measured, ca.timestamp_measured) AS timestamp_measured,
         CASE WHEN cb.table_name IS NOT NULL THEN cb.value ELSE ca.value END AS value,
         CASE WHEN cb.table_name IS NOT NULL THEN cb.unit ELSE ca.unit END AS unit,
         coalesce(k, 0) - coalesce(j, 0) AS d
  FROM cb FULL JOIN ca
    ON ca.table_name = cb.table_name AND ca.measurement_date = cb.measurement_date
   AND ca.station_number = cb.station_number AND ca.formula = cb.formula
   AND ca.timestamp_measured = cb.timestamp_measured
   AND ca.value IS NOT DISTINCT FROM cb.value AND ca.unit IS NOT DISTINCT FROM cb.unit)
SELECT table_name, CASE WHEN d > 0 THEN 'added' ELSE 'removed' END AS change,
       measurement_date, station_number, formula, timestamp_measured, value, unit
FROM net, range(abs(d)) r
WHERE d <> 0
"""

SCHEMA_HISTORY_SQL = """
WITH s AS (
  SELECT table_name, sequence_number, committed_at,
         CAST(json_extract(schema_json, '$.fields') AS VARCHAR) AS fields,
         json_extract_string(schema_json, '$.fields[*].name') AS columns
  FROM snapshots),
g AS (
  SELECT table_name, fields, any_value(columns) AS columns, min(sequence_number) AS first_sequence_number,
         arg_min(committed_at, sequence_number) AS first_committed_at, count(*) AS n_snapshots
  FROM s GROUP BY table_name, fields)
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY first_sequence_number) AS INTEGER) AS schema_version,
       columns, first_sequence_number, first_committed_at, n_snapshots
FROM g
"""

ABANDONED_LOADS_SQL = """
SELECT table_name, load_id, count(*) AS n_rows, min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM warehouse_rows w
WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.table_name = w.table_name AND s.load_id = w.load_id)
GROUP BY ALL
"""

SNAPSHOT_ROW_COUNT_CHECK_SQL = """
SELECT s.snapshot_id, s.table_name, s.load_id, s.added_records,
       count(w.load_id) AS rows_found,
       count(w.load_id) FILTER (WHERE w.measurement_date IS DISTINCT FROM TRY_CAST(s.partition_key AS DATE)) AS outside_day,
       s.added_records = count(w.load_id)
         AND count(w.load_id) FILTER (WHERE w.measurement_date IS DISTINCT FROM TRY_CAST(s.partition_key AS DATE)) = 0 AS matches
FROM snapshots s LEFT JOIN warehouse_rows w ON w.table_name = s.table_name AND w.load_id = s.load_id
GROUP BY s.snapshot_id, s.table_name, s.load_id, s.added_records
"""

SCHEMA_EVOLVING_WRITE_SQL = f"""
WITH {content_cte('cur')},
has AS (SELECT table_name, load_id, bool_or(schema_json LIKE '%"name": "unit"%') AS has_unit FROM snapshots GROUP BY ALL)
SELECT c.table_name, measurement_date, station_number, formula, timestamp_measured, value,
       CASE WHEN h.has_unit THEN unit END AS unit
FROM cur c JOIN has h USING (table_name, load_id)
"""

AVERAGES = ("SELECT table_name, measurement_date, station_number, formula, avg(value) AS avg_value, "
            "count(value) AS n_value FROM {src} GROUP BY ALL")

DAILY_AVERAGE_AS_OF_SQL = f"WITH {MIDDLE_CTE}, {content_cte('old', 'mid')} {AVERAGES.format(src='old')}"

REFRESH_DAILY_AVERAGE_SQL = f"WITH {content_cte('cur')} {AVERAGES.format(src='cur')}"

MERGE_DAILY_AVERAGE_SQL = REFRESH_DAILY_AVERAGE_SQL

PARTITION_RELAYOUT_SQL = TABLE_SCAN_SQL

COMPACT_CURRENT_ROWS_SQL = f"WITH {content_cte('cur')} SELECT {CONTENT_COLS} FROM cur"

ROLLBACK_TO_SNAPSHOT_SQL = f"WITH {MIDDLE_CTE}, {content_cte('old', 'mid')} SELECT {CONTENT_COLS} FROM old"

EXPIRE_SUPERSEDED_LOADS_SQL = """
WITH tip AS (SELECT table_name, max(sequence_number) AS tip FROM snapshots GROUP BY ALL),
kept AS (
  SELECT s.table_name, s.sequence_number FROM snapshots s JOIN tip USING (table_name)
  WHERE s.committed_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' OR s.sequence_number = tip.tip),
x AS (
  SELECT *, lead(sequence_number) OVER (PARTITION BY table_name, partition_key ORDER BY sequence_number) AS next_seq
  FROM snapshots),
readable AS (
  SELECT DISTINCT x.table_name, x.load_id FROM x JOIN kept k ON k.table_name = x.table_name
   AND k.sequence_number >= x.sequence_number AND (x.next_seq IS NULL OR k.sequence_number < x.next_seq))
SELECT w.table_name, measurement_date, station_number, formula, timestamp_measured, value, unit, w.load_id
FROM warehouse_rows w JOIN readable r ON r.table_name = w.table_name AND r.load_id = w.load_id
"""

LOAD_DAILY_WAREHOUSE_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT 'air_quality.daily_' || s.network AS table_name, c.measurement_date, c.station_number, c.formula,
       c.timestamp_measured, c.value
FROM clean c JOIN stations s USING (station_number)
"""

DAILY_PARTITION_WRITE_SQL = f"""
WITH {CLEAN_READINGS_CTE},
batch AS (
  SELECT 'air_quality.daily_' || s.network AS table_name, count(*) AS added_records
  FROM clean c JOIN stations s USING (station_number)
  WHERE c.measurement_date = DATE '2024-11-07' GROUP BY ALL),
tip AS (SELECT table_name, max(sequence_number) AS seq, arg_max(snapshot_id, sequence_number) AS sid
        FROM snapshots GROUP BY ALL)
SELECT b.table_name, coalesce(t.seq, 0) + 1 AS sequence_number, t.sid AS parent_snapshot_id,
       CASE WHEN EXISTS (SELECT 1 FROM snapshots s WHERE s.table_name = b.table_name AND s.partition_key = '2024-11-07')
            THEN 'overwrite' ELSE 'append' END AS operation,
       '2024-11-07' AS partition_key, b.added_records
FROM batch b LEFT JOIN tip t USING (table_name)
"""

RECONCILE_LANDING_WAREHOUSE_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {content_cte('wcur')},
land AS (
  SELECT 'air_quality.daily_' || s.network AS table_name, c.measurement_date, c.station_number, c.formula,
         c.timestamp_measured, c.value AS lv
  FROM clean c JOIN stations s USING (station_number)),
ware AS (
  SELECT table_name, measurement_date, station_number, formula, timestamp_measured,
         max(value) AS wv
  FROM wcur GROUP BY ALL),
j AS (
  SELECT coalesce(a.table_name, b.table_name) AS table_name,
         coalesce(a.measurement_date, b.measurement_date) AS measurement_date,
         a.measurement_date IS NOT NULL AS in_a, b.measurement_date IS NOT NULL AS in_b, lv, wv
  FROM land a FULL JOIN ware b
    ON a.table_name = b.table_name AND a.station_number = b.station_number AND a.formula = b.formula
   AND a.timestamp_measured = b.timestamp_measured)
SELECT table_name, measurement_date, count(*) FILTER (WHERE in_a) AS n_landing,
       count(*) FILTER (WHERE in_b) AS n_warehouse,
       count(*) FILTER (WHERE in_a AND NOT in_b) AS n_only_landing,
       count(*) FILTER (WHERE in_b AND NOT in_a) AS n_only_warehouse,
       count(*) FILTER (WHERE in_a AND in_b AND lv IS DISTINCT FROM wv) AS n_value_differs
FROM j GROUP BY ALL
"""

DAILY_END_TO_END_SQL = f"""
WITH merged AS ({LAND_API_RESPONSES_SQL}),
{clean_readings_cte("merged")}
SELECT 'air_quality.daily_' || s.network AS table_name, c.measurement_date, c.station_number, c.formula,
       avg(c.value) AS avg_value, count(c.value) AS n_value
FROM clean c JOIN stations s USING (station_number)
WHERE c.measurement_date = DATE '2024-11-07'
GROUP BY ALL
"""

DAILY_CALENDAR_SQL = """
WITH span AS (SELECT min(TRY_CAST(partition_key AS DATE)) AS f, max(TRY_CAST(partition_key AS DATE)) AS l
              FROM landed_records),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT strftime(day, '%Y-%m-%d') AS partition_key, day AS measurement_date,
       timezone('Europe/Amsterdam', CAST(day AS TIMESTAMP)) AS starts_at,
       timezone('Europe/Amsterdam', CAST(day + 1 AS TIMESTAMP)) AS ends_at,
       CAST((epoch(timezone('Europe/Amsterdam', CAST(day + 1 AS TIMESTAMP)))
             - epoch(timezone('Europe/Amsterdam', CAST(day AS TIMESTAMP)))) / 3600 AS INTEGER) AS day_hours
FROM days
"""

# Per non-empty successful response: sorted distinct record keys and the verdict against the landing schema.
RESPONSE_SCHEMA_CHECK_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM api_responses),
ok AS (
  SELECT request_id, requested_at, body FROM req
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0),
e AS (SELECT request_id, requested_at, unnest(from_json(body, '["JSON"]')) AS e FROM ok),
r AS (
  SELECT request_id, requested_at, json_keys(e) AS keys,
    (json_type(e->'station_number') NOT IN ('UBIGINT', 'BIGINT', 'NULL'))
    OR (json_type(e->'formula') NOT IN ('VARCHAR', 'NULL'))
    OR (json_type(e->'value') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'))
    OR (json_type(e->'timestamp_measured') NOT IN ('VARCHAR', 'NULL')) AS conflict,
    (e->'station_number') IS NULL OR (e->'formula') IS NULL OR (e->'value') IS NULL
    OR (e->'timestamp_measured') IS NULL AS missing
  FROM e),
g AS (
  SELECT request_id, any_value(requested_at) AS requested_at, list_sort(list_distinct(flatten(list(keys)))) AS fields,
         bool_or(coalesce(conflict, false)) AS conflict, bool_or(missing) AS missing
  FROM r GROUP BY request_id)
SELECT request_id, requested_at, fields,
       CASE WHEN conflict THEN 'conflict' WHEN missing THEN 'missing'
            WHEN len(list_filter(fields, lambda k: k NOT IN ('station_number', 'formula', 'value', 'timestamp_measured'))) > 0
            THEN 'added' ELSE 'same' END AS verdict
FROM g
"""

LOAD_CHANGED_DAYS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
fetched AS (SELECT partition_key, station_number, max(fetched_at) AS fetched_at FROM landed_records GROUP BY ALL),
key_days AS (
  SELECT DISTINCT partition_key, station_number,
         CAST(timezone('Europe/Amsterdam', timestamp_measured) AS DATE) AS measurement_date FROM landed_records),
changed AS (
  SELECT 'air_quality.daily_' || network AS table_name, measurement_date, max(fetched_at) AS fetched_at
  FROM key_days JOIN fetched USING (partition_key, station_number) JOIN stations USING (station_number) GROUP BY ALL),
loaded AS (
  SELECT table_name, CAST(partition_key AS DATE) AS measurement_date, arg_max(committed_at, sequence_number) AS committed_at
  FROM snapshots GROUP BY ALL),
counts AS (
  SELECT 'air_quality.daily_' || network AS table_name, measurement_date, count(*) AS n
  FROM clean JOIN stations USING (station_number) GROUP BY ALL)
SELECT table_name, measurement_date, CASE WHEN committed_at IS NULL THEN 'append' ELSE 'overwrite' END AS operation,
       coalesce(n, 0) AS added_records
FROM changed LEFT JOIN loaded USING (table_name, measurement_date) LEFT JOIN counts USING (table_name, measurement_date)
WHERE (committed_at IS NULL OR fetched_at > committed_at) AND (committed_at IS NOT NULL OR n > 0)
"""

LANDING_WRITE_EMPTY_KEYS_SQL = """
WITH answered AS (
  SELECT partition_key, station_number, arg_max(json_array_length(body), (requested_at, request_id)) AS n_records
  FROM (SELECT DISTINCT ON (request_id) * FROM api_responses)
  WHERE status_code = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' GROUP BY ALL),
emptied AS (SELECT partition_key, station_number, TRUE AS emptied FROM answered WHERE n_records = 0),
landed AS (SELECT partition_key, station_number, count(*) AS n FROM landed_records GROUP BY ALL)
SELECT partition_key, station_number, coalesce(n, 0) AS rows_before, CASE WHEN emptied THEN 0 ELSE n END AS rows_after
FROM landed FULL JOIN emptied USING (partition_key, station_number)
"""

LOAD_ADDED_FIELDS_SQL = f"""
WITH {REQUESTS_CTE},
newest AS (
  SELECT partition_key, arg_max(body, (requested_at, request_id)) AS body FROM outs o
  WHERE succeeded AND NOT EXISTS (
    SELECT 1 FROM (SELECT unnest(from_json(o.body, '[{{"timestamp_measured": "VARCHAR"}}]')) AS e) x
    WHERE TRY_CAST(x.e.timestamp_measured AS TIMESTAMPTZ) IS NULL)
  GROUP BY partition_key, station_number)
SELECT partition_key, e.station_number AS station_number, e.formula AS formula,
       CAST(e.timestamp_measured AS TIMESTAMPTZ) AS timestamp_measured, e.value AS value, e.unit AS unit
FROM (SELECT partition_key, unnest(from_json(body, '[{{"station_number": "BIGINT", "formula": "VARCHAR",
        "timestamp_measured": "VARCHAR", "value": "DOUBLE", "unit": "VARCHAR"}}]')) AS e FROM newest)
"""

PEAK_EIGHT_HOUR_MEAN_SQL = f"""
WITH {CLEAN_READINGS_CTE},
hourly AS (
  SELECT station_number, formula, CAST(floor(epoch(timestamp_measured) / 3600) AS BIGINT) AS h, avg(value) AS v
  FROM clean WHERE formula IN ('O3', 'CO') AND value IS NOT NULL GROUP BY ALL),
hours AS (SELECT DISTINCT station_number, formula, h + i AS h FROM hourly, range(8) r(i)),
means AS (
  SELECT station_number, formula, a.h, avg(v) AS m
  FROM hours a JOIN hourly b USING (station_number, formula) WHERE b.h BETWEEN a.h - 7 AND a.h
  GROUP BY ALL HAVING count(*) >= 6)
SELECT CAST(timezone('Europe/Amsterdam', to_timestamp(h * 3600)) AS DATE) AS measurement_date, station_number, formula,
       max(m) AS peak_value, count(*) AS n_means
FROM means GROUP BY ALL
"""

BACKFILL_ROUNDS_REPORT_SQL = f"""
WITH {REQUESTS_CTE},
rounds AS (SELECT backfill_id, attempt AS round, count(*) AS n_requests FROM outs WHERE backfill_id IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT backfill_id, partition_key, station_number, min(attempt) FILTER (WHERE succeeded) AS closed_in
  FROM outs o WHERE backfill_id IS NOT NULL AND NOT EXISTS (
    FROM landed_records l WHERE l.partition_key = o.partition_key AND l.station_number = o.station_number)
  GROUP BY ALL)
SELECT backfill_id, round, count(g.partition_key) FILTER (WHERE closed_in IS NULL OR closed_in >= round) AS gaps_before,
       count(g.partition_key) FILTER (WHERE closed_in IS NULL OR closed_in > round) AS gaps_after, n_requests
FROM rounds LEFT JOIN gaps g USING (backfill_id) GROUP BY backfill_id, round, n_requests
"""

# A range starts at a missing day without one before it, and ends at the first one without one after it.
MISSING_KEY_RANGES_SQL = f"""
WITH missing AS (SELECT station_number, CAST(partition_key AS DATE) AS d FROM ({MISSING_PARTITIONS_SQL})),
firsts AS (SELECT * FROM missing m WHERE NOT EXISTS (FROM missing o WHERE o.station_number = m.station_number AND o.d = m.d - 1)),
lasts AS (SELECT * FROM missing m WHERE NOT EXISTS (FROM missing o WHERE o.station_number = m.station_number AND o.d = m.d + 1))
SELECT station_number, CAST(f.d AS VARCHAR) AS first_day, CAST(min(l.d) AS VARCHAR) AS last_day, min(l.d) - f.d + 1 AS n_days
FROM firsts f JOIN lasts l USING (station_number) WHERE l.d >= f.d GROUP BY station_number, f.d
"""

FETCH_BUDGET_PER_LANE_SQL = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM fetch_calls),
busy AS (
  SELECT a.fetch_id, a.lane, a.call_id, count(*) AS n
  FROM calls a JOIN calls b ON a.fetch_id = b.fetch_id AND a.lane = b.lane
   AND b.called_at >= a.called_at AND b.called_at < a.called_at + INTERVAL 5 MINUTE GROUP BY ALL),
budgets AS (SELECT fetch_id, 100 // count(DISTINCT lane) AS lane_budget FROM calls GROUP BY ALL)
SELECT fetch_id, lane, count(*) AS n_calls, count(DISTINCT lane_run) AS n_runs, max(n) AS max_in_window, lane_budget,
       max(n) > lane_budget AS over_budget
FROM calls JOIN busy USING (fetch_id, lane, call_id) JOIN budgets USING (fetch_id) GROUP BY fetch_id, lane, lane_budget
"""

# Without the quantiles, which are estimates.
MONTHLY_AVERAGE_FROM_DAYS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT CAST(date_trunc('month', measurement_date) AS DATE) AS month, station_number, formula,
       count(DISTINCT measurement_date) FILTER (WHERE value IS NOT NULL) AS n_days, count(value) AS n_value, avg(value) AS avg_value
FROM clean GROUP BY ALL
"""

# Every version of a table with what it holds of each reading; a stretch starts where the version before held something else.
READING_HISTORY_SQL = """
WITH loads AS (
  SELECT table_name, partition_key, load_id, sequence_number, committed_at,
         lead(sequence_number) OVER d AS next_number, lead(committed_at) OVER d AS next_at
  FROM snapshots WINDOW d AS (PARTITION BY table_name, partition_key ORDER BY sequence_number)),
held AS (
  SELECT table_name, measurement_date, station_number, formula, timestamp_measured, sequence_number, committed_at,
         next_number, next_at, max(value) AS value
  FROM warehouse_rows JOIN loads USING (table_name, load_id) GROUP BY ALL),
follows AS (
  SELECT a.*, b.sequence_number IS NOT NULL AS repeated
  FROM held a LEFT JOIN held b
    ON a.table_name = b.table_name AND a.measurement_date = b.measurement_date AND a.station_number = b.station_number
   AND a.formula = b.formula AND a.timestamp_measured = b.timestamp_measured AND a.next_number = b.sequence_number
   AND a.value IS NOT DISTINCT FROM b.value),
firsts AS (
  SELECT * FROM held a WHERE NOT EXISTS (
    FROM held b WHERE a.table_name = b.table_name AND a.measurement_date = b.measurement_date
     AND a.station_number = b.station_number AND a.formula = b.formula AND a.timestamp_measured = b.timestamp_measured
     AND b.next_number = a.sequence_number AND a.value IS NOT DISTINCT FROM b.value))
SELECT f.table_name, f.measurement_date, f.station_number, f.formula, f.timestamp_measured, f.value,
       f.sequence_number AS first_version, f.committed_at AS valid_from,
       arg_min_null(l.next_at, l.sequence_number) AS valid_to
FROM firsts f JOIN follows l
  ON f.table_name = l.table_name AND f.measurement_date = l.measurement_date AND f.station_number = l.station_number
 AND f.formula = l.formula AND f.timestamp_measured = l.timestamp_measured AND NOT l.repeated AND l.sequence_number >= f.sequence_number
GROUP BY ALL
"""

LOAD_AFTER_LAYOUT_CHANGE_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {content_cte('live')},
batch AS (
  SELECT 'air_quality.daily_' || network AS table_name, measurement_date, station_number, formula, timestamp_measured, value,
         CAST(NULL AS VARCHAR) AS unit
  FROM clean JOIN stations USING (station_number) WHERE measurement_date = DATE '2024-11-07')
SELECT {CONTENT_COLS} FROM live
WHERE measurement_date <> DATE '2024-11-07' OR table_name NOT IN (SELECT table_name FROM batch)
UNION ALL SELECT {CONTENT_COLS} FROM batch
"""

COMPACTION_THEN_RELOAD_SQL = f"""
WITH {CLEAN_READINGS_CTE},
stats AS (
  SELECT table_name, load_id, measurement_date, count(*) AS n_rows, count(value) AS n_value, avg(value) AS avg_value
  FROM warehouse_rows GROUP BY ALL),
tips AS (SELECT table_name, max(sequence_number) AS n, CAST(max(partition_key) AS DATE) AS d FROM snapshots GROUP BY ALL),
shown AS (
  SELECT v.table_name, v.sequence_number, v.operation, CAST(s.partition_key AS DATE) AS measurement_date,
         arg_max(s.load_id, s.sequence_number) AS load_id
  FROM snapshots v JOIN snapshots s ON s.table_name = v.table_name AND s.sequence_number <= v.sequence_number GROUP BY ALL),
held AS (
  SELECT table_name, sequence_number, operation, measurement_date, n_rows, n_value, avg_value
  FROM shown JOIN stats USING (table_name, load_id, measurement_date)),
reloaded AS (
  SELECT 'air_quality.daily_' || network AS table_name, measurement_date, count(*) AS n_rows, count(value) AS n_value,
         avg(value) AS avg_value
  FROM clean JOIN stations USING (station_number) GROUP BY ALL)
SELECT * FROM held
UNION ALL
SELECT table_name, n + added, CASE added WHEN 1 THEN 'replace' ELSE 'overwrite' END, measurement_date, n_rows, n_value, avg_value
FROM held JOIN tips USING (table_name), (VALUES (1), (2)) a(added) WHERE sequence_number = n AND (added = 1 OR measurement_date <> d)
UNION ALL
SELECT table_name, n + 2, 'overwrite', measurement_date, n_rows, n_value, avg_value
FROM reloaded JOIN tips USING (table_name) WHERE measurement_date = d
"""
