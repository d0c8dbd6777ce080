"""DuckDB SQL stating the results of the queries that are plain SQL.

Tables are views named after the stored tables.  Times are compared in UTC:
``timezone('UTC', ts)`` gives the UTC wall clock of a zoned timestamp, so
hours, dates and weekdays do not depend on the DuckDB session zone.  Used by
the tests to compare each query with an independent engine.
"""

_UTC = "timezone('UTC', {c})"

# Default clocks of the queries (UTC).
AS_OF = "TIMESTAMPTZ '2026-05-29 00:00:00+00'"
ALERT_AS_OF = "TIMESTAMPTZ '2026-05-30 12:00:00+00'"
HISTORY_AS_OF = "TIMESTAMPTZ '2026-05-31 12:00:00+00'"
UPCOMING_AS_OF = "TIMESTAMPTZ '2026-05-30 00:00:00+00'"

TELEMETRY_COLS = ("device_id, user_id, timestamp, temp_interior_c, temp_exterior_c, samples_averaged, "
                  "uptime_s, wifi_rssi_dbm, firmware_version, processed_at, ingest_source")

HOURLY_ENRICHED_ROLLUP = f"""
WITH r AS (
  SELECT device_id, date_trunc('hour', timestamp) AS hour, temp_interior_c
  FROM telemetry_history WHERE timestamp >= {AS_OF} - INTERVAL 90 DAY
), w AS (
  SELECT forecast_hour, avg(temp_c) AS wt, avg(humidity) AS wh FROM weather_hours GROUP BY forecast_hour
)
SELECT r.device_id, r.hour AS timestamp,
       CASE WHEN bool_or(isnan(r.temp_interior_c)) THEN 'NaN'::DOUBLE ELSE avg(r.temp_interior_c) END AS temperature_in,
       any_value(w.wt) AS temperature_out, any_value(w.wt) AS weather_temp, any_value(w.wh) AS weather_humidity
FROM r LEFT JOIN w ON r.hour = w.forecast_hour
GROUP BY r.device_id, r.hour
"""

LOOKBACK_FILTER = f"""
SELECT {TELEMETRY_COLS} FROM telemetry_history WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
"""

ATTACH_WEATHER = """
SELECT t.device_id, t.timestamp, t.temp_interior_c, t.temp_exterior_c, w.forecast_hour,
       w.temp_c AS weather_temp, w.humidity AS weather_humidity, w.fetched_at
FROM telemetry_history t LEFT JOIN weather_hours w ON date_trunc('hour', t.timestamp) = w.forecast_hour
"""

CALENDAR_FEATURES = f"""
SELECT device_id, timestamp, CAST(extract(hour FROM {_UTC.format(c='timestamp')}) AS INTEGER) AS hour_of_day,
       CAST(dayofweek({_UTC.format(c='timestamp')}) + 1 AS INTEGER) AS day_of_week
FROM telemetry_history
"""

REGRESSION_TRAINING_SET = f"""
SELECT t.device_id, t.timestamp, t.temp_interior_c AS label,
       CAST(extract(hour FROM {_UTC.format(c='t.timestamp')}) AS INTEGER) AS hour_of_day,
       CAST(dayofweek({_UTC.format(c='t.timestamp')}) + 1 AS INTEGER) AS day_of_week,
       w.temp_c AS real_outdoor_temp, w.humidity, t.temp_exterior_c AS estimated_outdoor_temp
FROM telemetry_history t JOIN weather_hours w
  ON date_trunc('hour', t.timestamp) = date_trunc('hour', w.forecast_hour)
WHERE t.timestamp >= {AS_OF} - INTERVAL 30 DAY
"""

ACTIVE_DEVICES = f"""
SELECT DISTINCT device_id FROM telemetry_history WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
"""

COUNT_DEVICES = """
SELECT CAST(count(DISTINCT device_id) AS BIGINT) AS n_devices FROM telemetry_history
WHERE device_id LIKE 'device-sim-%'
"""

OVER_TEMPERATURE = """
SELECT device_id, user_id, timestamp, temp_interior_c, processed_at FROM telemetry_history
WHERE temp_interior_c > 35 AND NOT isnan(temp_interior_c)
"""

ALERTS_SINCE_CURSOR = f"""
WITH f AS (SELECT * FROM forecast_runs WHERE forecast_timestamp >= {ALERT_AS_OF}),
p AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY generated_at DESC, forecast_timestamp) AS rn FROM f)
SELECT device_id, forecast_timestamp, predicted_temp, lower_bound, upper_bound, generated_at
FROM p WHERE rn = 1 AND predicted_temp >= 30 AND NOT isnan(predicted_temp)
"""

ALERTS_IN_WINDOW = f"""
WITH f AS (
  SELECT * FROM forecast_runs
  WHERE generated_at > {ALERT_AS_OF} - INTERVAL 65 MINUTE
    AND forecast_timestamp BETWEEN {ALERT_AS_OF} AND {ALERT_AS_OF} + INTERVAL 6 HOUR
    AND predicted_temp >= 28 AND NOT isnan(predicted_temp)
), p AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY forecast_timestamp, generated_at DESC) AS rn FROM f)
SELECT device_id, forecast_timestamp, predicted_temp, lower_bound, upper_bound, generated_at FROM p WHERE rn = 1
"""

ALERT_PAYLOAD = f"""
WITH a AS ({ALERTS_SINCE_CURSOR})
SELECT device_id, floor(predicted_temp * 10 + 0.5) / 10 AS predicted_temp,
       floor(CASE WHEN predicted_temp > 28 THEN predicted_temp + 1.5 ELSE predicted_temp END * 10 + 0.5) / 10 AS feels_like,
       lower_bound, upper_bound, forecast_timestamp AS forecast_for, generated_at
FROM a
"""

ATTACH_OWNER = f"""
WITH a AS ({ALERT_PAYLOAD})
SELECT a.device_id, a.predicted_temp, a.feels_like, a.lower_bound, a.upper_bound, a.forecast_for,
       d.user_id, a.generated_at
FROM a JOIN device_registry d ON a.device_id = d.device_id
WHERE d.user_id IS NOT NULL AND d.user_id <> ''
"""

ALERT_RUN_SUMMARY = f"""
WITH f AS (SELECT * FROM forecast_runs WHERE forecast_timestamp >= {ALERT_AS_OF})
SELECT CAST((SELECT count(*) FROM f) AS BIGINT) AS total_rows,
       CAST((SELECT count(DISTINCT device_id) FROM f) AS BIGINT) AS devices_processed,
       CAST((SELECT count(*) FROM ({ATTACH_OWNER})) AS BIGINT) AS published,
       (SELECT max(generated_at) FROM f) AS next_cursor
"""

HEAT_ALERTS_CURSOR = ATTACH_OWNER

HEAT_ALERTS_WINDOW = f"""
WITH a AS ({ALERTS_IN_WINDOW})
SELECT device_id, floor(predicted_temp * 10 + 0.5) / 10 AS predicted_temp,
       floor(CASE WHEN predicted_temp > 28 THEN predicted_temp + 1.5 ELSE predicted_temp END * 10 + 0.5) / 10 AS feels_like,
       forecast_timestamp AS forecast_for
FROM a
"""

LATEST_WEATHER_REVISION = """
SELECT forecast_hour, location, temp_c, humidity, feelslike_c, wind_kph, pressure_mb, condition_text, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY forecast_hour ORDER BY fetched_at DESC, location DESC, temp_c DESC,
                                     humidity DESC, feelslike_c DESC, wind_kph DESC, pressure_mb DESC,
                                     condition_text DESC) AS rn
      FROM weather_hours WHERE fetched_at IS NOT NULL) WHERE rn = 1
"""

FORECAST_FEATURES = f"""
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY forecast_hour ORDER BY fetched_at DESC, location DESC,
                                 temp_c DESC, humidity DESC, feelslike_c DESC, wind_kph DESC, pressure_mb DESC,
                                 condition_text DESC) AS rn
                 FROM weather_hours WHERE fetched_at IS NOT NULL AND fetched_at <= {AS_OF}) WHERE rn = 1
)
SELECT forecast_hour AS prediction_hour,
       CAST(extract(hour FROM {_UTC.format(c='forecast_hour')}) AS INTEGER) AS hour_of_day,
       CAST(dayofweek({_UTC.format(c='forecast_hour')}) + 1 AS INTEGER) AS day_of_week,
       temp_c AS real_outdoor_temp, humidity, temp_c AS estimated_outdoor_temp
FROM l WHERE forecast_hour > {AS_OF} AND forecast_hour <= {AS_OF} + INTERVAL 24 HOUR
"""

PREDICTION_GRID = f"""
SELECT d.device_id, f.prediction_hour, f.hour_of_day, f.day_of_week, f.real_outdoor_temp, f.humidity,
       f.estimated_outdoor_temp
FROM ({ACTIVE_DEVICES}) d CROSS JOIN ({FORECAST_FEATURES}) f
"""

LATEST_PREDICTION = """
SELECT device_id, prediction_hour, predicted_temp_c, will_increase_6h, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC, prediction_hour) AS rn
      FROM hourly_predictions) WHERE rn = 1
"""

UPCOMING_PREDICTIONS = f"""
SELECT device_id, CAST(rank AS INTEGER) AS rank, prediction_hour, predicted_temp_c, will_increase_6h, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY prediction_hour, created_at DESC) AS rank
      FROM hourly_predictions
      WHERE prediction_hour BETWEEN {UPCOMING_AS_OF} AND {UPCOMING_AS_OF} + INTERVAL 24 HOUR)
WHERE rank <= 24
"""

UPCOMING_PREDICTIONS_LATEST = f"""
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, prediction_hour ORDER BY created_at DESC) AS rn
                 FROM hourly_predictions
                 WHERE prediction_hour BETWEEN {UPCOMING_AS_OF} AND {UPCOMING_AS_OF} + INTERVAL 24 HOUR) WHERE rn = 1
)
SELECT device_id, CAST(rank AS INTEGER) AS rank, prediction_hour, predicted_temp_c, will_increase_6h, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY prediction_hour) AS rank FROM l)
WHERE rank <= 24
"""

DEVICE_HISTORY = f"""
SELECT device_id, CAST(rank AS INTEGER) AS rank, user_id, timestamp, temp_interior_c, temp_exterior_c,
       samples_averaged, uptime_s, wifi_rssi_dbm, firmware_version, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, processed_at DESC) AS rank
      FROM telemetry_history
      WHERE timestamp >= {HISTORY_AS_OF} - INTERVAL 24 HOUR
        AND CAST({_UTC.format(c='timestamp')} AS DATE) >= CAST({_UTC.format(c=HISTORY_AS_OF)} AS DATE) - INTERVAL 7 DAY)
WHERE rank <= 100
"""

SCOPE_TO_OWNER = f"""
SELECT {TELEMETRY_COLS} FROM telemetry_history t
WHERE EXISTS (SELECT 1 FROM device_registry d WHERE d.device_id = t.device_id AND d.user_id = 'USR_000000007')
"""

RECENT_NOTIFICATIONS = """
SELECT device_id, CAST(rank AS INTEGER) AS rank, notification_id, user_id, predicted_temp, feels_like, forecast_for,
       notification_title, notification_body, fcm_message_id, sent_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY sent_at DESC, notification_id) AS rank
      FROM notification_log) WHERE rank <= 20
"""

REFRESH_LATEST_PER_DEVICE = f"""
SELECT device_id, user_id, timestamp, temp_interior_c, temp_exterior_c, samples_averaged, uptime_s,
       wifi_rssi_dbm, firmware_version, {AS_OF} AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, processed_at DESC) AS rn
      FROM telemetry_history WHERE timestamp <= {AS_OF}) WHERE rn = 1
"""

PREVIEW_FORECASTS = """
SELECT device_id, forecast_timestamp, round(predicted_temp, 2) AS predicted_temp
FROM forecast_runs WHERE generated_at = (SELECT max(generated_at) FROM forecast_runs)
ORDER BY device_id, forecast_timestamp LIMIT 5
"""

EXPIRE_TELEMETRY = f"""
SELECT {TELEMETRY_COLS} FROM telemetry_history
WHERE CAST({_UTC.format(c='timestamp')} AS DATE) >= CAST({_UTC.format(c=AS_OF)} AS DATE) - INTERVAL 365 DAY
"""

PURGE_TEST_DEVICES = f"""
SELECT {TELEMETRY_COLS} FROM telemetry_history WHERE NOT (device_id LIKE 'device-%')
"""

APPEND_TELEMETRY = f"""
SELECT {TELEMETRY_COLS}, CAST({_UTC.format(c='timestamp')} AS DATE) AS event_date FROM telemetry_history
"""

NARROW_TO_TELEMETRY = f"""
SELECT device_id, CAST(NULL AS VARCHAR) AS user_id, timestamp, temp_interior_c,
       CAST(NULL AS DOUBLE) AS temp_exterior_c, CAST(NULL AS BIGINT) AS samples_averaged,
       CAST(NULL AS BIGINT) AS uptime_s, CAST(NULL AS BIGINT) AS wifi_rssi_dbm,
       CAST(NULL AS VARCHAR) AS firmware_version, CAST(NULL AS VARCHAR) AS ingest_source,
       CAST({_UTC.format(c='timestamp')} AS DATE) AS event_date
FROM telemetry_history
"""

LABEL_RISE = f"""
WITH r AS (SELECT * FROM telemetry_history WHERE timestamp >= {AS_OF} - INTERVAL 30 DAY),
l AS (SELECT device_id, timestamp, temp_interior_c,
             lead(temp_interior_c, 6) OVER (PARTITION BY device_id ORDER BY timestamp, processed_at, temp_interior_c NULLS FIRST) AS future_temp
      FROM r)
SELECT device_id, timestamp, temp_interior_c, future_temp,
       CASE WHEN temp_interior_c IS NULL THEN false
            WHEN future_temp IS NULL THEN NULL
            WHEN isnan(future_temp - temp_interior_c) THEN false
            ELSE future_temp - temp_interior_c > 0.5 END AS will_increase
FROM l
"""

CLASSIFICATION_TRAINING_SET = f"""
WITH r AS (SELECT * FROM telemetry_history WHERE timestamp >= {AS_OF} - INTERVAL 30 DAY),
l AS (SELECT device_id, timestamp, temp_interior_c, temp_exterior_c,
             lead(temp_interior_c, 6) OVER (PARTITION BY device_id ORDER BY timestamp, processed_at, temp_interior_c NULLS FIRST) AS future_temp
      FROM r),
lab AS (SELECT *, CASE WHEN temp_interior_c IS NULL THEN false
                       WHEN isnan(future_temp - temp_interior_c) THEN false
                       ELSE future_temp - temp_interior_c > 0.5 END AS label
        FROM l WHERE future_temp IS NOT NULL)
SELECT lab.device_id, lab.timestamp, lab.label,
       CAST(extract(hour FROM {_UTC.format(c='lab.timestamp')}) AS INTEGER) AS hour_of_day,
       CAST(dayofweek({_UTC.format(c='lab.timestamp')}) + 1 AS INTEGER) AS day_of_week,
       w.temp_c AS real_outdoor_temp, w.humidity, lab.temp_exterior_c AS estimated_outdoor_temp
FROM lab JOIN weather_hours w ON date_trunc('hour', lab.timestamp) = date_trunc('hour', w.forecast_hour)
"""

COMBINE_PREDICTIONS = f"""
WITH runs AS (SELECT DISTINCT created_at FROM hourly_predictions ORDER BY created_at DESC LIMIT 2),
reg AS (SELECT prediction_hour, device_id, predicted_temp_c FROM hourly_predictions
        WHERE created_at = (SELECT max(created_at) FROM runs)),
cls AS (SELECT prediction_hour, device_id, will_increase_6h FROM hourly_predictions
        WHERE created_at IN (SELECT created_at FROM runs))
SELECT reg.prediction_hour, reg.device_id, reg.predicted_temp_c, cls.will_increase_6h, {AS_OF} AS created_at
FROM reg JOIN cls ON reg.prediction_hour = cls.prediction_hour AND reg.device_id = cls.device_id
"""

CHECK_WEATHER_ROWS = """
SELECT fetched_at, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN forecast_hour IS NULL OR temp_c IS NULL OR NOT isfinite(temp_c)
                      OR humidity IS NULL OR NOT isfinite(humidity) THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid,
       sum(CASE WHEN forecast_hour IS NULL OR temp_c IS NULL OR NOT isfinite(temp_c)
                 OR humidity IS NULL OR NOT isfinite(humidity) THEN 1 ELSE 0 END) = 0 AS accepted
FROM weather_hours GROUP BY fetched_at
"""

CAP_TRAINING_ROWS = f"""
SELECT * FROM ({REGRESSION_TRAINING_SET}) s
ORDER BY device_id NULLS FIRST, timestamp NULLS FIRST, real_outdoor_temp NULLS FIRST, humidity NULLS FIRST,
         label NULLS FIRST, estimated_outdoor_temp NULLS FIRST
LIMIT 100000
"""

_HOURLY_30 = HOURLY_ENRICHED_ROLLUP.replace("INTERVAL 90 DAY", "INTERVAL 30 DAY")

GAP_FILLED_HOURLY_GRID = f"""
WITH h AS (SELECT device_id, timestamp, temperature_in FROM ({_HOURLY_30})
           WHERE temperature_in IS NOT NULL AND isfinite(temperature_in)),
o AS (SELECT device_id, timestamp AS t0, temperature_in AS v0,
             lead(timestamp) OVER w AS t1, lead(temperature_in) OVER w AS v1
      FROM h WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)),
g AS (SELECT *, unnest(generate_series(0, CASE WHEN t1 IS NULL THEN 0
                 ELSE CAST((epoch(t1) - epoch(t0)) / 3600 AS BIGINT) - 1 END)) AS k FROM o)
SELECT device_id, t0 + k * INTERVAL 1 HOUR AS timestamp,
       CASE WHEN k = 0 THEN v0 ELSE v0 + (v1 - v0) * (k * 3600.0) / (epoch(t1) - epoch(t0)) END AS value,
       k > 0 AS filled
FROM g
"""

DECOMPOSE_HOURLY = f"""
WITH g AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS n FROM ({GAP_FILLED_HOURLY_GRID})),
t AS (SELECT device_id, timestamp, value,
             CASE WHEN count(value) OVER w25 = 25
                  THEN (sum(value) OVER w25 - 0.5 * (lag(value, 12) OVER w + lead(value, 12) OVER w)) / 24 END AS trend
      FROM g WHERE n >= 48
      WINDOW w AS (PARTITION BY device_id ORDER BY timestamp),
             w25 AS (PARTITION BY device_id ORDER BY timestamp ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)),
r AS (SELECT device_id, extract(hour FROM timezone('UTC', timestamp)) AS hod, avg(value - trend) AS raw
      FROM t WHERE trend IS NOT NULL GROUP BY ALL),
s AS (SELECT device_id, hod, raw - avg(raw) OVER (PARTITION BY device_id) AS seasonal FROM r)
SELECT t.device_id, t.timestamp, t.value, t.trend, s.seasonal,
       CASE WHEN t.trend IS NOT NULL THEN t.value - t.trend - s.seasonal END AS residual
FROM t LEFT JOIN s ON t.device_id = s.device_id AND extract(hour FROM timezone('UTC', t.timestamp)) = s.hod
"""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT')"

DECODE_ALERTS = f"""
WITH m AS (SELECT message_id, arg_min(data, delivery_attempt) AS data FROM alert_outbox GROUP BY message_id),
t AS (SELECT message_id, TRY(decode(from_base64(data))) AS txt FROM m WHERE data IS NOT NULL AND data <> ''),
j AS (SELECT message_id, CAST(txt AS JSON) AS j FROM t WHERE txt IS NOT NULL AND json_valid(txt)),
f AS (
  SELECT message_id,
         CASE json_type(j, '$.device_id')
              WHEN 'VARCHAR' THEN nullif(j->>'$.device_id', '')
              WHEN 'BIGINT' THEN nullif(j->>'$.device_id', '0')
              WHEN 'UBIGINT' THEN nullif(j->>'$.device_id', '0') END AS device_id,
         CASE WHEN json_type(j, '$.predicted_temp') IN {_NUMERIC}
              THEN CAST(j->>'$.predicted_temp' AS DOUBLE) END AS predicted_temp,
         CASE WHEN json_type(j, '$.feels_like') IN {_NUMERIC}
              THEN CAST(j->>'$.feels_like' AS DOUBLE) END AS fl,
         TRY_CAST(j->>'$.lower_bound' AS DOUBLE) AS lower_bound,
         TRY_CAST(j->>'$.upper_bound' AS DOUBLE) AS upper_bound,
         j->>'$.forecast_for' AS forecast_for, j->>'$.user_id' AS user_id, j->>'$.generated_at' AS generated_at,
         json_type(j) AS jt
  FROM j)
SELECT message_id, device_id, predicted_temp, coalesce(fl, predicted_temp) AS feels_like, lower_bound, upper_bound,
       forecast_for, user_id, generated_at
FROM f WHERE jt = 'OBJECT' AND device_id IS NOT NULL AND predicted_temp IS NOT NULL
  AND isfinite(predicted_temp)
"""

CLASSIFY_SEVERITY = f"""
SELECT message_id,
       CASE WHEN predicted_temp >= 32 THEN 'heat_alert' WHEN predicted_temp >= 28 THEN 'high' ELSE 'normal' END AS tier,
       CASE WHEN predicted_temp >= 32 THEN 'Alerta de calor' WHEN predicted_temp >= 28 THEN 'Temperatura alta proxima'
            ELSE 'Pronostico de temperatura' END AS title
FROM ({DECODE_ALERTS})
"""

RESOLVE_OWNER = f"""
SELECT a.message_id, a.device_id,
       coalesce(nullif(a.user_id, ''), nullif(d.userId, ''), nullif(d.user_id, '')) AS user_id
FROM ({DECODE_ALERTS}) a LEFT JOIN device_registry d ON a.device_id = d.device_id
"""

RESOLVE_PUSH_TOKEN = f"""
SELECT * FROM (
  SELECT o.message_id, o.device_id, o.user_id,
         coalesce(nullif(u.fcmToken, ''), nullif(u.fcm_token, ''), nullif(d.fcmToken, ''), nullif(d.fcm_token, '')) AS fcm_token
  FROM ({RESOLVE_OWNER}) o
  LEFT JOIN app_users u ON o.user_id = u.user_id
  LEFT JOIN device_registry d ON o.device_id = d.device_id)
WHERE fcm_token IS NOT NULL
"""

_SHORTEST = "regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"

NOTIFICATION_RECORDS = f"""
WITH a AS ({DECODE_ALERTS}), t AS ({RESOLVE_PUSH_TOKEN})
SELECT a.message_id, a.device_id, nullif(t.user_id, '') AS user_id, a.predicted_temp, a.feels_like, a.forecast_for,
       CASE WHEN a.predicted_temp >= 32 THEN 'Alerta de calor' WHEN a.predicted_temp >= 28 THEN 'Temperatura alta proxima'
            ELSE 'Pronostico de temperatura' END AS notification_title,
       'En 6 horas la temperatura llegará a ' || {_SHORTEST.format(c='a.predicted_temp')} || '°C. Considera ventilar el espacio.'
           AS notification_body,
       CAST(NULL AS VARCHAR) AS fcm_message_id, TIMESTAMPTZ '2026-05-31 00:00:00+00' AS sent_at
FROM a JOIN t ON a.message_id = t.message_id
"""

FLATTEN_WEATHER_LIST = """
WITH r AS (SELECT response_id, CAST(body AS JSON) AS j FROM weather_responses
           WHERE provider = 'forecast_list' AND json_valid(body)),
e AS (SELECT response_id, unnest(CAST(j->'$.list' AS JSON[])) AS e FROM r WHERE json_type(j, '$.list') = 'ARRAY')
SELECT response_id, to_timestamp(CAST(e->>'$.dt' AS BIGINT)) AS forecast_hour,
       round(CAST(e->>'$.main.temp' AS DOUBLE), 2) AS temp,
       CAST(trunc(CAST(e->>'$.main.humidity' AS DOUBLE)) AS BIGINT) AS humidity
FROM e WHERE e->>'$.dt' IS NOT NULL
"""

FLATTEN_WEATHER_DAYS = """
WITH r AS (SELECT response_id, requested_location, fetched_at, CAST(body AS JSON) AS j FROM weather_responses
           WHERE provider = 'forecast_days' AND json_valid(body)),
d AS (SELECT response_id, requested_location, fetched_at, j->>'$.location.name' AS name,
             unnest(CAST(j->'$.forecast.forecastday' AS JSON[])) AS d
      FROM r WHERE json_type(j, '$.forecast.forecastday') = 'ARRAY'),
h AS (SELECT response_id, requested_location, fetched_at, name, unnest(CAST(d->'$.hour' AS JSON[])) AS h
      FROM d WHERE json_type(d, '$.hour') = 'ARRAY')
SELECT response_id, to_timestamp(CAST(h->>'$.time_epoch' AS BIGINT)) AS forecast_hour,
       coalesce(nullif(name, ''), requested_location) AS location,
       TRY_CAST(h->>'$.temp_c' AS DOUBLE) AS temp_c, TRY_CAST(h->>'$.humidity' AS DOUBLE) AS humidity,
       TRY_CAST(h->>'$.feelslike_c' AS DOUBLE) AS feelslike_c, TRY_CAST(h->>'$.wind_kph' AS DOUBLE) AS wind_kph,
       coalesce(h->>'$.condition.text', '') AS condition_text, fetched_at
FROM h WHERE h->>'$.time_epoch' IS NOT NULL
"""

TELEMETRY_DAILY_SUMMARY = f"""
SELECT device_id, CAST({_UTC.format(c='timestamp')} AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(count(u) AS BIGINT) AS n_usable, min(u) AS min_temp, avg(u) AS mean_temp, max(u) AS max_temp,
       avg(CASE WHEN temp_interior_c = -127 OR temp_interior_c = 0 THEN 1.0 ELSE 0.0 END) AS suspect_share
FROM (SELECT *, CASE WHEN isfinite(temp_interior_c) AND temp_interior_c NOT IN (-127, 0)
                     THEN temp_interior_c END AS u FROM telemetry_history)
GROUP BY ALL
"""

FORECAST_ACCURACY = """
WITH h AS (SELECT device_id, date_trunc('hour', timestamp) AS forecast_timestamp,
                  CASE WHEN bool_or(isnan(temp_interior_c)) THEN 'NaN'::DOUBLE ELSE avg(temp_interior_c) END AS actual
           FROM telemetry_history GROUP BY ALL),
j AS (SELECT f.*, h.actual,
             CAST(ceil((epoch(f.forecast_timestamp) - epoch(f.generated_at)) / 3600.0) AS INTEGER) AS horizon_h
      FROM forecast_runs f JOIN h USING (device_id, forecast_timestamp)
      WHERE isfinite(f.predicted_temp) AND h.actual IS NOT NULL AND isfinite(h.actual))
SELECT device_id, horizon_h, CAST(count(*) AS BIGINT) AS n_forecasts, avg(abs(predicted_temp - actual)) AS mae,
       avg(CASE WHEN actual >= lower_bound AND actual <= upper_bound THEN 1.0 ELSE 0.0 END) AS coverage
FROM j GROUP BY ALL
"""

FIRMWARE_VERSIONS = f"""
SELECT CAST({_UTC.format(c='timestamp')} AS DATE) AS day, lower(trim(firmware_version)) AS firmware,
       CAST(count(*) AS BIGINT) AS n_readings, CAST(count(DISTINCT device_id) AS BIGINT) AS n_devices
FROM telemetry_history GROUP BY ALL
"""

DEVICE_STALENESS = f"""
WITH l AS (SELECT device_id, timestamp, temp_interior_c,
                  row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, processed_at DESC,
                                     temp_interior_c DESC) AS rn
           FROM telemetry_history WHERE timestamp <= {AS_OF})
SELECT l.device_id, nullif(d.user_id, '') AS owner, l.timestamp AS last_seen, l.temp_interior_c AS last_temp,
       (epoch({AS_OF}) - epoch(l.timestamp)) / 3600.0 AS hours_since
FROM l LEFT JOIN device_registry d ON l.device_id = d.device_id
WHERE l.rn = 1 AND l.timestamp < {AS_OF} - INTERVAL 24 HOUR
"""

DEVICE_LATEST = """
SELECT device_id, device_name, user_id, userId, firmware_version, last_seen, last_telemetry, diagnostics, updated_at
FROM device_registry
"""

DEVICES_FOR_USER = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, device_id, device_name, firmware_version, last_seen, last_telemetry,
       diagnostics, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY device_id) AS rank
      FROM device_registry WHERE user_id IS NOT NULL AND user_id <> '')
WHERE rank <= 100
"""

_LATEST_READING = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, processed_at DESC) AS rn
               FROM telemetry_history) WHERE rn = 1
"""

STREAM_DEVICE_SNAPSHOT = f"""
SELECT device_id, user_id, firmware_version, timestamp AS last_seen, temp_interior_c, temp_exterior_c,
       samples_averaged, uptime_s, wifi_rssi_dbm
FROM ({_LATEST_READING})
"""

DEVICE_SNAPSHOT = f"""
WITH n AS ({_LATEST_READING}),
m AS (SELECT coalesce(d.device_id, n.device_id) AS device_id, d.*, n.device_id AS n_device,
             n.user_id AS n_user, n.firmware_version AS n_fw, n.timestamp AS n_ts, n.processed_at AS n_proc,
             n.temp_interior_c AS n_ti, n.temp_exterior_c AS n_te, n.samples_averaged AS n_sa,
             n.uptime_s AS n_up, n.wifi_rssi_dbm AS n_rssi,
             (n.device_id IS NOT NULL AND (d.last_seen IS NULL OR d.last_seen <= n.timestamp)) AS take_new
      FROM device_registry d FULL OUTER JOIN n ON d.device_id = n.device_id)
SELECT device_id, device_name,
       CASE WHEN take_new THEN n_user ELSE user_id END AS user_id, userId, fcmToken, fcm_token,
       CASE WHEN take_new THEN n_fw ELSE firmware_version END AS firmware_version,
       CASE WHEN take_new THEN n_ts ELSE last_seen END AS last_seen,
       CASE WHEN take_new THEN {{'temp_interior_c': n_ti, 'temp_exterior_c': n_te, 'samples_averaged': n_sa}}
            ELSE last_telemetry END AS last_telemetry,
       CASE WHEN take_new THEN {{'uptime_s': CAST(n_up AS DOUBLE), 'wifi_rssi_dbm': CAST(n_rssi AS DOUBLE)}}
            ELSE diagnostics END AS diagnostics,
       CASE WHEN take_new THEN n_proc ELSE updated_at END AS updated_at
FROM m
"""

REPLACE_FORECASTS = """
SELECT device_id, forecast_timestamp, predicted_temp, lower_bound, upper_bound, confidence_level, generated_at
FROM forecast_runs WHERE generated_at = (SELECT max(generated_at) FROM forecast_runs)
"""

UPLOAD_RECORDS_TO_TELEMETRY = """
SELECT seq, j->>'$.device_id' AS device_id, CAST(j->>'$.timestamp' AS TIMESTAMPTZ) AS timestamp,
       CAST(j->>'$.value' AS DOUBLE) AS value, CAST(j->>'$.processed_at' AS TIMESTAMPTZ) AS processed_at
FROM (SELECT seq, CAST(raw_payload AS JSON) AS j FROM sensor_payloads
      WHERE file_source IS NOT NULL AND json_valid(raw_payload))
WHERE json_type(j) = 'OBJECT' AND json_exists(j, '$.timestamp')
"""

INGEST_DELAY_HISTOGRAM = f"""
WITH d AS (SELECT ingest_source, CAST({_UTC.format(c='processed_at')} AS DATE) AS day,
                  (epoch_us(processed_at) - epoch_us(timestamp)) / 3.6e9 AS h FROM telemetry_history)
SELECT ingest_source, day,
       CASE WHEN h < 1 THEN 'under_1h' WHEN h < 6 THEN '1h_6h' WHEN h < 24 THEN '6h_24h'
            WHEN h < 72 THEN '1d_3d' ELSE 'over_3d' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS n_readings, max(h) AS max_delay_h
FROM d GROUP BY ALL
"""

DEVICE_OUTAGES = """
WITH s AS (SELECT device_id, timestamp, min(wifi_rssi_dbm) AS wifi, min(uptime_s) AS uptime
           FROM telemetry_history WHERE timestamp IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(timestamp) OVER w AS back_at, lead(uptime) OVER w AS up_after FROM s
      WINDOW w AS (PARTITION BY device_id ORDER BY timestamp))
SELECT device_id, timestamp AS silent_from, back_at, wifi AS wifi_before,
       up_after < (epoch_us(back_at) - epoch_us(timestamp)) / 1e6 AS restarted
FROM n WHERE back_at > timestamp + INTERVAL 6 HOUR
"""

HEAT_EPISODES = """
WITH h AS (SELECT device_id, date_trunc('hour', timestamp) AS hour, max(temp_interior_c) AS most
           FROM telemetry_history WHERE isfinite(temp_interior_c) AND temp_interior_c NOT IN (0, -127)
           GROUP BY ALL HAVING min(temp_interior_c) >= 30),
g AS (SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY device_id ORDER BY hour) AS spell FROM h),
e AS (SELECT device_id, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS n_hours, max(most) AS max_temp
      FROM g GROUP BY device_id, spell)
SELECT *, (SELECT min(generated_at) FROM forecast_runs f
           WHERE f.device_id = e.device_id AND predicted_temp >= 30 AND NOT isnan(predicted_temp)
             AND forecast_timestamp BETWEEN start_hour AND end_hour AND generated_at < start_hour) AS warned_at
FROM e
"""

ALERT_OUTCOMES = f"""
WITH l AS (SELECT message_id, bool_or(coalesce(fcm_message_id <> '', false)) AS sent,
                  min(sent_at) FILTER (WHERE fcm_message_id <> '') AS sent_at FROM push_log GROUP BY message_id)
SELECT m.message_id, o.device_id, o.user_id, l.message_id IS NOT NULL AS logged, coalesce(l.sent, false) AS sent, l.sent_at,
       CASE WHEN l.sent THEN 'sent' WHEN l.message_id IS NOT NULL THEN 'unsent' WHEN o.message_id IS NULL THEN 'unusable'
            WHEN t.message_id IS NULL AND o.user_id IS NULL THEN 'no_owner' WHEN t.message_id IS NULL THEN 'no_token'
            ELSE 'lost' END AS outcome
FROM (SELECT DISTINCT message_id FROM alert_outbox) m LEFT JOIN ({RESOLVE_OWNER}) o ON m.message_id = o.message_id
LEFT JOIN ({RESOLVE_PUSH_TOKEN}) t ON m.message_id = t.message_id LEFT JOIN l ON m.message_id = l.message_id
"""

REFERENCE_SQL: dict[str, str] = {
    "device_outages": DEVICE_OUTAGES,
    "heat_episodes": HEAT_EPISODES,
    "hourly_enriched_rollup": HOURLY_ENRICHED_ROLLUP,
    "lookback_filter": LOOKBACK_FILTER,
    "attach_weather": ATTACH_WEATHER,
    "calendar_features": CALENDAR_FEATURES,
    "regression_training_set": REGRESSION_TRAINING_SET,
    "active_devices": ACTIVE_DEVICES,
    "count_devices": COUNT_DEVICES,
    "over_temperature": OVER_TEMPERATURE,
    "alerts_since_cursor": ALERTS_SINCE_CURSOR,
    "alerts_in_window": ALERTS_IN_WINDOW,
    "alert_payload": ALERT_PAYLOAD,
    "attach_owner": ATTACH_OWNER,
    "alert_run_summary": ALERT_RUN_SUMMARY,
    "heat_alerts_cursor": HEAT_ALERTS_CURSOR,
    "heat_alerts_window": HEAT_ALERTS_WINDOW,
    "latest_weather_revision": LATEST_WEATHER_REVISION,
    "forecast_features": FORECAST_FEATURES,
    "prediction_grid": PREDICTION_GRID,
    "latest_prediction": LATEST_PREDICTION,
    "upcoming_predictions": UPCOMING_PREDICTIONS,
    "upcoming_predictions_latest": UPCOMING_PREDICTIONS_LATEST,
    "device_history": DEVICE_HISTORY,
    "scope_to_owner": SCOPE_TO_OWNER,
    "refresh_latest_per_device": REFRESH_LATEST_PER_DEVICE,
    "preview_forecasts": PREVIEW_FORECASTS,
    "expire_telemetry": EXPIRE_TELEMETRY,
    "purge_test_devices": PURGE_TEST_DEVICES,
    "label_rise": LABEL_RISE,
    "classification_training_set": CLASSIFICATION_TRAINING_SET,
    "combine_predictions": COMBINE_PREDICTIONS,
    "gap_filled_hourly_grid": GAP_FILLED_HOURLY_GRID,
    "decompose_hourly": DECOMPOSE_HOURLY,
    "cap_training_rows": CAP_TRAINING_ROWS,
    "telemetry_daily_summary": TELEMETRY_DAILY_SUMMARY,
    "forecast_accuracy": FORECAST_ACCURACY,
    "firmware_versions": FIRMWARE_VERSIONS,
    "device_staleness": DEVICE_STALENESS,
    "ingest_delay_histogram": INGEST_DELAY_HISTOGRAM,
    "device_latest": DEVICE_LATEST,
    "devices_for_user": DEVICES_FOR_USER,
    "device_snapshot": DEVICE_SNAPSHOT,
    "replace_forecasts": REPLACE_FORECASTS,
}


def _erased(table: str, rule: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, count(*) FILTER (gone) AS n_removed, count(*) FILTER (NOT gone) AS n_kept
  FROM (SELECT coalesce({rule}, false) AS gone FROM {table})"""


_OWN_DEVICE = "device_id IN (FROM own)"
_OWN_ROW = f"CASE WHEN coalesce(user_id, '') = '' THEN {_OWN_DEVICE} ELSE user_id = 'USR_000000007' END"

# Rows that the erasure of one user removes from each table and leaves there.
REFERENCE_SQL["erase_user_data"] = """
WITH own AS (SELECT device_id FROM device_registry
             WHERE coalesce(nullif("userId", ''), nullif(user_id, '')) = 'USR_000000007' AND device_id IS NOT NULL)
""" + " UNION ALL ".join([
    _erased("device_registry", _OWN_DEVICE), _erased("app_users", "user_id = 'USR_000000007'"),
    _erased("telemetry_history", _OWN_ROW), _erased("forecast_runs", _OWN_DEVICE), _erased("hourly_predictions", _OWN_DEVICE),
    _erased("notification_log", _OWN_ROW), _erased("push_log", _OWN_ROW)])

REFERENCE_SQL["restore_device_owners"] = """
WITH named AS (
  SELECT device_id, user_id,
         row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, processed_at DESC, user_id) AS place
  FROM telemetry_history WHERE user_id <> ''),
ids AS (SELECT device_id FROM device_registry UNION SELECT device_id FROM telemetry_history)
SELECT i.device_id, coalesce(nullif(r.user_id, ''), nullif(r."userId", ''), n.user_id) AS user_id,
       CASE WHEN r.user_id <> '' THEN 'user_id' WHEN r."userId" <> '' THEN 'userId'
            WHEN n.user_id IS NOT NULL THEN 'history' ELSE 'none' END AS source,
       r.device_id IS NOT NULL AS registered, n.user_id AS history_user_id
FROM ids i LEFT JOIN device_registry r ON r.device_id = i.device_id
LEFT JOIN named n ON n.device_id = i.device_id AND n.place = 1
"""

REFERENCE_SQL["alert_threshold_tradeoff"] = """
WITH hours AS (
  SELECT device_id, date_trunc('hour', timestamp) AS hour, bool_and(temp_interior_c >= 30) AS hot
  FROM telemetry_history WHERE isfinite(temp_interior_c) AND temp_interior_c NOT IN (0, -127) GROUP BY ALL),
compared AS (
  SELECT f.predicted_temp AS t, hot,
         CAST(ceil((epoch_us(f.forecast_timestamp) - epoch_us(f.generated_at)) / 3.6e9) AS BIGINT) AS lead_hours
  FROM forecast_runs f JOIN hours h ON h.device_id = f.device_id AND h.hour = date_trunc('hour', f.forecast_timestamp)
  WHERE isfinite(f.predicted_temp) AND f.generated_at < f.forecast_timestamp)
SELECT CAST(26 + k / 2.0 AS DOUBLE) AS threshold, lead_hours,
       count(*) FILTER (t >= 26 + k / 2.0 AND hot) AS n_hits, count(*) FILTER (t >= 26 + k / 2.0 AND NOT hot) AS n_false,
       count(*) FILTER (t < 26 + k / 2.0 AND hot) AS n_missed, count(*) FILTER (t < 26 + k / 2.0 AND NOT hot) AS n_quiet
FROM compared, range(17) AS steps(k) GROUP BY ALL
"""
