"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each statement reads the input tables as views named after them and is a
second, independent formulation used to test the Spark jobs: plain windows
per key, no bucketing, no two-level scans.  Instants are handled as naive
UTC timestamps so the host time zone never matters.
"""

from __future__ import annotations

TIMEOUT_US = 14_400_000_000
DEBOUNCE_US = 5_000_000

# Stored events with naive UTC instants.
EVENTS_CTE = """
events AS (
  SELECT event_id, timezone('UTC', occurred_at) AS occurred_at, timezone('UTC', received_at) AS received_at,
         event_type, app, source, device_id, kafka_partition, kafka_offset,
         timezone('UTC', created_at) AS created_at
  FROM app_events
)"""

# Sessions with the default rules: debounce 5 s, timeout 4 h, as_of the latest event.
SESSIONS_CTE = EVENTS_CTE + f""",
s_ev AS (
  SELECT *, epoch_us(occurred_at) AS t, event_type = 'OPEN' AS is_open
  FROM events WHERE occurred_at <= (SELECT max(occurred_at) FROM events)
),
s_nb AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(is_open) OVER w AS prev_open, row_number() OVER w AS rn
  FROM s_ev
  WINDOW w AS (PARTITION BY device_id, app
               ORDER BY occurred_at, kafka_partition NULLS LAST, kafka_offset NULLS LAST, event_id)
),
s_gr AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR NOT prev_open
                      OR (is_open AND t - prev_t > {DEBOUNCE_US})
                      OR (NOT is_open AND t - prev_t > {TIMEOUT_US}) THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id, app ORDER BY rn ROWS UNBOUNDED PRECEDING) AS g
  FROM s_nb
),
s_grp AS (
  SELECT device_id, app, g,
         arg_min(event_id, rn) AS session_id, arg_min(occurred_at, rn) AS first_event_at,
         min(occurred_at) FILTER (WHERE is_open) AS started_at,
         max(occurred_at) FILTER (WHERE NOT is_open) AS ended_at,
         max(t) FILTER (WHERE is_open) AS last_open_t,
         count(*) FILTER (WHERE is_open) AS opens,
         min(t) AS first_t
  FROM s_gr GROUP BY device_id, app, g
),
sessions AS (
  SELECT session_id, first_event_at, device_id, app, started_at, ended_at,
         CASE WHEN opens > 0 AND ended_at IS NOT NULL
              THEN epoch_us(ended_at) - epoch_us(started_at) END AS duration_us,
         CASE WHEN opens = 0 THEN 'UNMATCHED_CLOSE'
              WHEN ended_at IS NOT NULL THEN 'COMPLETED'
              WHEN lead(first_t) OVER (PARTITION BY device_id, app ORDER BY g) - last_open_t <= {TIMEOUT_US}
                THEN 'SUPERSEDED'
              WHEN epoch_us((SELECT max(occurred_at) FROM events)) - last_open_t > {TIMEOUT_US} THEN 'ABANDONED'
              ELSE 'ACTIVE' END AS status,
         CAST(greatest(opens - 1, 0) AS INTEGER) AS duplicate_opens,
         CAST(first_event_at AS DATE) AS session_date
  FROM s_grp
)"""

SESSION_COLUMNS = ("session_id, first_event_at, device_id, app, started_at, ended_at, duration_us, status, "
                   "duplicate_opens, session_date")

# Completed sessions split across UTC minutes, hours or days; counts on the start bucket.
def _rollup_cte(name: str, unit: str) -> str:
    return f"""
{name}_use AS (
  SELECT device_id, app, b AS bucket_start,
         least(epoch_us(ended_at), epoch_us(b + INTERVAL 1 {unit})) - greatest(epoch_us(started_at), epoch_us(b))
           AS usage_us
  FROM (SELECT *, unnest(generate_series(date_trunc('{unit}', started_at),
                                         date_trunc('{unit}', ended_at - INTERVAL 1 MICROSECOND),
                                         INTERVAL 1 {unit})) AS b
        FROM sessions WHERE status = 'COMPLETED' AND duration_us > 0)
),
{name}_cnt AS (
  SELECT device_id, app, date_trunc('{unit}', started_at) AS bucket_start,
         count(*) FILTER (WHERE status = 'COMPLETED') AS session_count, count(*) AS open_count,
         sum(CASE WHEN status = 'COMPLETED' THEN duration_us ELSE 0 END) AS completed_duration_us,
         max(CASE WHEN status = 'COMPLETED' THEN duration_us END) AS max_session_us
  FROM sessions WHERE started_at IS NOT NULL GROUP BY ALL
),
{name} AS (
  SELECT device_id, app, bucket_start,
         CAST(coalesce(u.usage_us, 0) AS BIGINT) AS usage_us,
         CAST(coalesce(c.session_count, 0) AS BIGINT) AS session_count,
         CAST(coalesce(c.open_count, 0) AS BIGINT) AS open_count,
         CAST(coalesce(c.completed_duration_us, 0) AS BIGINT) AS completed_duration_us,
         c.max_session_us
  FROM (SELECT device_id, app, bucket_start, sum(usage_us) AS usage_us FROM {name}_use GROUP BY ALL) u
  FULL JOIN {name}_cnt c USING (device_id, app, bucket_start)
)"""


ROLLUPS_CTE = SESSIONS_CTE + "," + _rollup_cte("minutes", "minute") + "," + _rollup_cte("hours", "hour") + "," \
    + _rollup_cte("days", "day") + """,
daily AS (
  SELECT device_id, app, CAST(bucket_start AS DATE) AS local_date, usage_us, session_count, open_count,
         completed_duration_us, max_session_us
  FROM days WHERE usage_us <> 0 OR session_count <> 0 OR open_count <> 0 OR completed_duration_us <> 0
),
hourly AS (
  SELECT device_id, app, bucket_start, CAST(hour(bucket_start) AS INTEGER) AS local_hour, usage_us,
         session_count, open_count
  FROM hours WHERE usage_us <> 0 OR session_count <> 0 OR open_count <> 0
),
series AS (
  SELECT k.device_id, k.app, CAST(d AS DATE) AS local_date,
         coalesce(x.usage_us, 0) AS usage_us, coalesce(x.session_count, 0) AS session_count,
         coalesce(x.open_count, 0) AS open_count, coalesce(x.completed_duration_us, 0) AS completed_duration_us,
         x.max_session_us
  FROM (SELECT device_id, app, min(local_date) AS first_date FROM daily GROUP BY ALL) k,
       LATERAL (SELECT unnest(generate_series(CAST(k.first_date AS TIMESTAMP),
                                              CAST((SELECT max(local_date) FROM daily) AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS d)
  LEFT JOIN daily x ON x.device_id = k.device_id AND x.app = k.app AND x.local_date = CAST(d AS DATE)
),
nights AS (
  SELECT k.device_id, k.app, CAST(d AS DATE) AS night_date,
         CAST(coalesce(x.night_us, 0) AS BIGINT) AS night_us, CAST(coalesce(x.day_us, 0) AS BIGINT) AS day_us
  FROM (SELECT device_id, app, min(CAST(bucket_start AS DATE)) AS first_date FROM hourly WHERE usage_us > 0 GROUP BY ALL) k,
       LATERAL (SELECT unnest(generate_series(CAST(k.first_date AS TIMESTAMP),
                  CAST((SELECT max(CAST(bucket_start AS DATE)) FROM hourly) AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
  LEFT JOIN (SELECT device_id, app, CAST(bucket_start - INTERVAL 6 HOUR AS DATE) AS night_date,
                    sum(CASE WHEN local_hour >= 22 OR local_hour < 6 THEN usage_us ELSE 0 END) AS night_us,
                    sum(usage_us) AS day_us
             FROM hourly GROUP BY ALL) x
    ON x.device_id = k.device_id AND x.app = k.app AND x.night_date = CAST(d AS DATE)
)"""


def _q(cte: str, body: str) -> str:
    """``WITH <cte> <body>``; a body starting with ',' adds more CTEs first."""
    return "WITH " + cte.strip() + "\n" + body.strip()


SESSIONIZE_SQL = _q(SESSIONS_CTE, f"SELECT {SESSION_COLUMNS} FROM sessions")

INCOMPLETE_SESSIONS_SQL = _q(SESSIONS_CTE, """
SELECT session_id, first_event_at, device_id, app,
       CASE WHEN status <> 'COMPLETED' THEN status ELSE 'DUPLICATE_OPEN' END AS issue,
       started_at, ended_at, duplicate_opens
FROM sessions WHERE status <> 'COMPLETED' OR duplicate_opens > 0""")

SESSIONS_BETWEEN_SQL = _q(SESSIONS_CTE, f"""
SELECT {SESSION_COLUMNS} FROM sessions
WHERE CASE WHEN status = 'COMPLETED' AND duration_us > 0
           THEN started_at < TIMESTAMP '2026-09-08' AND ended_at > TIMESTAMP '2026-09-01'
           ELSE coalesce(started_at, ended_at) >= TIMESTAMP '2026-09-01'
                AND coalesce(started_at, ended_at) < TIMESTAMP '2026-09-08' END""")

SESSION_QUALITY_SQL = _q(SESSIONS_CTE, """
SELECT status, count(*) AS sessions, count(*) / (SELECT count(*) FROM sessions) AS share,
       count(*) FILTER (WHERE duplicate_opens > 0) AS with_duplicate_opens
FROM sessions GROUP BY status""")

SESSION_LENGTH_STATS_SQL = _q(SESSIONS_CTE, """
SELECT device_id, app, count(*) AS sessions, avg(duration_us) AS mean_us,
       quantile_cont(duration_us, 0.5) AS median_us, max(duration_us) AS max_us
FROM sessions WHERE status = 'COMPLETED' GROUP BY device_id, app""")

LATEST_SESSION_SQL = _q(SESSIONS_CTE, """
SELECT device_id, app, arg_max(session_id, (ended_at, started_at, session_id)) AS session_id,
       arg_max(started_at, (ended_at, started_at, session_id)) AS started_at, max(ended_at) AS ended_at,
       arg_max(duration_us, (ended_at, started_at, session_id)) AS duration_us
FROM sessions WHERE status = 'COMPLETED' GROUP BY device_id, app""")

USAGE_MINUTE_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, bucket_start, usage_us, session_count, open_count FROM minutes
WHERE usage_us <> 0 OR session_count <> 0 OR open_count <> 0""")

USAGE_HOURLY_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, bucket_start, local_hour, usage_us, session_count, open_count FROM hourly""")

USAGE_DAILY_SQL = _q(ROLLUPS_CTE, "SELECT * FROM daily")

DENSIFY_DAILY_SQL = _q(ROLLUPS_CTE, "SELECT * FROM series")

PEAK_HOUR_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, CAST(arg_max(local_hour, (total, -local_hour)) AS INTEGER) AS peak_hour,
       CAST(max(total) AS BIGINT) AS usage_us
FROM (SELECT device_id, app, local_hour, sum(usage_us) AS total FROM hourly GROUP BY ALL)
WHERE total > 0 GROUP BY device_id, app""")

OPEN_COUNTS_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, local_date, CAST(coalesce(r.raw_opens, 0) AS BIGINT) AS raw_opens,
       CAST(coalesce(d.open_count, 0) AS BIGINT) AS debounced_opens
FROM (SELECT device_id, app, CAST(occurred_at AS DATE) AS local_date, count(*) AS raw_opens
      FROM events WHERE event_type = 'OPEN' GROUP BY ALL) r
FULL JOIN daily d USING (device_id, app, local_date)
WHERE coalesce(r.raw_opens, 0) <> 0 OR coalesce(d.open_count, 0) <> 0""")

WEEKEND_VS_WEEKDAY_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app,
       avg(usage_us) FILTER (WHERE isodow(local_date) >= 6) AS weekend_mean_us,
       avg(usage_us) FILTER (WHERE isodow(local_date) < 6) AS weekday_mean_us,
       CASE WHEN avg(usage_us) FILTER (WHERE isodow(local_date) < 6) <> 0
            THEN avg(usage_us) FILTER (WHERE isodow(local_date) >= 6)
                 / avg(usage_us) FILTER (WHERE isodow(local_date) < 6) END AS ratio
FROM series GROUP BY device_id, app""")

DAILY_ANOMALIES_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, local_date, usage_us, baseline_mean, baseline_std,
       CASE WHEN baseline_std IS NOT NULL AND baseline_std <> 0
            THEN (usage_us - baseline_mean) / baseline_std END AS score,
       coalesce(abs(CASE WHEN baseline_std IS NOT NULL AND baseline_std <> 0
                         THEN (usage_us - baseline_mean) / baseline_std END) > 3, false) AS flagged
FROM (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(usage_us) OVER w END AS baseline_mean,
                CASE WHEN count(*) OVER w = 7 THEN stddev_samp(usage_us) OVER w END AS baseline_std
      FROM series
      WINDOW w AS (PARTITION BY device_id, app ORDER BY local_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))""")

ROLLING_USAGE_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, local_date, CAST(count(*) OVER w AS INTEGER) AS window_days,
       avg(usage_us) OVER w AS rolling_mean_us
FROM series WINDOW w AS (PARTITION BY device_id, app ORDER BY local_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")

DAILY_TREND_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, local_date, usage_us,
       usage_us - lag(usage_us) OVER (PARTITION BY device_id, app ORDER BY local_date) AS change_us,
       CASE WHEN count(*) OVER k >= 2
            THEN regr_slope(usage_us, epoch(CAST(local_date AS TIMESTAMP)) / 86400) OVER k END AS slope_us_per_day
FROM series WINDOW k AS (PARTITION BY device_id, app)""")

HOURLY_PROFILE_SQL = _q(ROLLUPS_CTE, """
SELECT k.device_id, k.app, CAST(h AS INTEGER) AS local_hour, CAST(coalesce(t.total, 0) AS BIGINT) AS total_us,
       coalesce(t.total, 0) / k.dates AS mean_us, coalesce(t.total, 0) / k.all_us AS share
FROM (SELECT device_id, app, count(*) AS dates, sum(usage_us) AS all_us FROM series GROUP BY ALL
      HAVING sum(usage_us) > 0) k,
     LATERAL (SELECT unnest(range(24)) AS h)
LEFT JOIN (SELECT device_id, app, local_hour, sum(usage_us) AS total FROM hourly GROUP BY ALL) t
  ON t.device_id = k.device_id AND t.app = k.app AND t.local_hour = h""")

HIGH_USAGE_DAYS_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, local_date, usage_us, open_count, q_usage, q_opens
FROM (SELECT *, quantile_cont(usage_us, 0.9) OVER k AS q_usage, quantile_cont(open_count, 0.9) OVER k AS q_opens
      FROM series WINDOW k AS (PARTITION BY device_id, app))
WHERE usage_us > q_usage AND open_count > q_opens""")

NIGHT_USAGE_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, night_date, night_us, day_us,
       CASE WHEN day_us <> 0 THEN night_us / day_us END AS share,
       CASE WHEN count(*) OVER k >= 2
            THEN regr_slope(night_us, epoch(CAST(night_date AS TIMESTAMP)) / 86400) OVER k END AS slope_us_per_day
FROM nights WINDOW k AS (PARTITION BY device_id, app)""")

NIGHT_CHANGE_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, night_date, recent_mean, prior_mean,
       CASE WHEN sqrt(vr / 7 + vp / 7) <> 0 THEN (recent_mean - prior_mean) / sqrt(vr / 7 + vp / 7) END AS t
FROM (SELECT *, count(*) OVER b AS n, avg(night_us) OVER r AS recent_mean, avg(night_us) OVER p AS prior_mean,
             var_samp(night_us) OVER r AS vr, var_samp(night_us) OVER p AS vp
      FROM nights
      WINDOW r AS (PARTITION BY device_id, app ORDER BY night_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             p AS (PARTITION BY device_id, app ORDER BY night_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING),
             b AS (PARTITION BY device_id, app ORDER BY night_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
WHERE n = 14""")

FORECAST_MOVING_AVERAGE_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, local_date, CAST(local_date + INTERVAL 1 DAY AS DATE) AS target_date,
       'moving_average' AS model, predicted_us
FROM (SELECT *, count(*) OVER w AS n, avg(usage_us) OVER w AS predicted_us FROM series
      WINDOW w AS (PARTITION BY device_id, app ORDER BY local_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
WHERE n = 7""")

ABNORMAL_SESSIONS_SQL = _q(SESSIONS_CTE, """
, done AS (SELECT * FROM sessions WHERE status = 'COMPLETED'),
med AS (SELECT device_id, app, quantile_cont(duration_us, 0.5) AS med FROM done GROUP BY ALL),
mad AS (SELECT device_id, app, quantile_cont(abs(duration_us - med), 0.5) AS mad
        FROM done JOIN med USING (device_id, app) GROUP BY ALL)
SELECT session_id, first_event_at, device_id, app, duration_us,
       0.6745 * (duration_us - med) / mad AS score
FROM done JOIN med USING (device_id, app) JOIN mad USING (device_id, app)
WHERE mad <> 0 AND abs(0.6745 * (duration_us - med) / mad) > 3.5""")

CURRENT_STATUS_SQL = _q(EVENTS_CTE, """
SELECT device_id, app,
       arg_max(event_type, (occurred_at, kafka_partition IS NULL, kafka_partition, kafka_offset IS NULL,
                            kafka_offset, event_id)) AS last_event_type,
       max(occurred_at) AS last_event_at,
       arg_max(event_type, (occurred_at, kafka_partition IS NULL, kafka_partition, kafka_offset IS NULL,
                            kafka_offset, event_id)) = 'OPEN'
         AND epoch_us(TIMESTAMP '2026-10-05 20:00:00') - epoch_us(max(occurred_at)) <= 14400000000 AS in_use
FROM events WHERE occurred_at <= TIMESTAMP '2026-10-05 20:00:00' GROUP BY device_id, app""")

STORED_ROW_COUNTS_SQL = _q(EVENTS_CTE, """
SELECT CAST(occurred_at AS DATE) AS event_date, kafka_partition, count(*) AS rows,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE event_type = 'OPEN') AS opens,
       count(*) FILTER (WHERE event_type = 'CLOSE') AS closes
FROM events GROUP BY ALL""")

RECENT_EVENTS_SQL = _q(EVENTS_CTE, """
SELECT device_id, CAST(rank AS INTEGER) AS rank, event_id, occurred_at, event_type, app
FROM (SELECT *, row_number() OVER (PARTITION BY device_id
                                   ORDER BY occurred_at DESC, received_at DESC, event_id DESC) AS rank
      FROM events)
WHERE rank <= 20""")

LOOKUP_EVENT_SQL = _q(EVENTS_CTE, """
SELECT event_id, occurred_at, event_type, app, device_id, kafka_partition, kafka_offset FROM events
WHERE event_id = (SELECT arg_min(event_id, (occurred_at, event_id)) FROM events)""")

APPLY_RETENTION_SQL = _q(EVENTS_CTE, """
SELECT event_id, occurred_at, CAST(occurred_at AS DATE) AS event_date,
       CAST(occurred_at AS DATE) < DATE '2026-10-10' - INTERVAL 60 DAY AS expired
FROM events""")

ANONYMIZE_EVENTS_SQL = _q(EVENTS_CTE, """
SELECT sha256('demo-salt|' || event_id || '|' || CAST(epoch_us(occurred_at) AS VARCHAR)) AS event_key,
       sha256('demo-salt|' || device_id) AS device_hash, date_trunc('hour', occurred_at) AS occurred_at,
       event_type, app
FROM events""")

EXPORT_HISTORY_SQL = _q(EVENTS_CTE, """
SELECT *, CAST(occurred_at AS DATE) AS event_date FROM events
WHERE occurred_at >= TIMESTAMP '2026-09-01' AND occurred_at < TIMESTAMP '2026-10-01'""")

LATE_EVENTS_SQL = _q(EVENTS_CTE, """
, pos AS (
  SELECT event_id, occurred_at,
         occurred_at < max(occurred_at) OVER (PARTITION BY device_id ORDER BY kafka_partition, kafka_offset
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ooo
  FROM events WHERE kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
)
SELECT e.event_id, e.occurred_at, e.device_id, epoch_us(e.received_at) - epoch_us(e.occurred_at) AS delay_us,
       epoch_us(e.received_at) - epoch_us(e.occurred_at) > 3600000000 AS late,
       coalesce(p.ooo, false) AS out_of_order
FROM events e LEFT JOIN pos p USING (event_id, occurred_at)
WHERE epoch_us(e.received_at) - epoch_us(e.occurred_at) > 3600000000 OR coalesce(p.ooo, false)""")

LATENCY_STATS_SQL = _q(EVENTS_CTE, """
, m AS (
  SELECT source, 'receive' AS metric, epoch_us(received_at) - epoch_us(occurred_at) AS v
  FROM events WHERE kafka_offset IS NOT NULL
  UNION ALL
  SELECT source, 'write', epoch_us(created_at) - epoch_us(received_at) FROM events WHERE kafka_offset IS NOT NULL
)
SELECT source, metric, count(*) AS rows, quantile_cont(v, 0.5) AS p50_us, quantile_cont(v, 0.95) AS p95_us,
       quantile_cont(v, 0.99) AS p99_us, avg(CASE WHEN v <= 1000000 THEN 1.0 ELSE 0.0 END) AS within_target
FROM m GROUP BY ALL""")

USAGE_CORRELATION_SQL = _q(ROLLUPS_CTE, """
, score AS (
  SELECT device_id, local_date, arg_max(score, (noted_at, score)) AS score
  FROM day_scores WHERE score IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT s.device_id, s.local_date, s.score, coalesce(u.usage_us, 0) AS usage_us
  FROM score s LEFT JOIN (SELECT device_id, local_date, sum(usage_us) AS usage_us FROM daily GROUP BY ALL) u
    USING (device_id, local_date)
)
SELECT device_id, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND stddev_samp(usage_us) > 0 AND stddev_samp(score) > 0
            THEN covar_samp(usage_us, score) / (stddev_samp(usage_us) * stddev_samp(score)) END AS correlation
FROM j GROUP BY device_id""")

THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") key, timezone('UTC', "timestamp") AS ts FROM usage_log)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS records,
       count(DISTINCT key) + max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS devices
FROM r GROUP BY ALL"""

USAGE_WEEKLY_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, app, CAST(date_trunc('week', local_date) AS DATE) AS week_start,
       CAST(sum(usage_us) AS BIGINT) AS usage_us, CAST(sum(session_count) AS BIGINT) AS session_count,
       CAST(sum(open_count) AS BIGINT) AS open_count, count(*) FILTER (WHERE usage_us > 0) AS active_days,
       max(max_session_us) AS max_session_us
FROM daily GROUP BY ALL""")

DEVICE_DAILY_SUMMARY_SQL = _q(ROLLUPS_CTE, """
SELECT device_id, local_date, CAST(sum(usage_us) AS BIGINT) AS usage_us,
       count(*) FILTER (WHERE usage_us > 0) AS apps_used, CAST(sum(open_count) AS BIGINT) AS open_count,
       max(max_session_us) AS longest_session_us, arg_min(app, (-usage_us, app)) AS top_app
FROM daily GROUP BY ALL""")

APP_DAILY_REACH_SQL = _q(ROLLUPS_CTE, """
SELECT app, local_date, count(*) AS devices, CAST(sum(usage_us) AS BIGINT) AS usage_us,
       sum(usage_us) / count(*) AS usage_per_device_us
FROM daily WHERE usage_us > 0 OR open_count > 0 GROUP BY ALL""")

SESSION_GAPS_SQL = _q(SESSIONS_CTE, """
, ext AS (
  SELECT g.device_id, g.app, g.session_id, g.first_event_at, l.last_t,
         lead(g.first_t) OVER (PARTITION BY g.device_id, g.app ORDER BY g.g) AS next_t
  FROM s_grp g JOIN (SELECT device_id, app, g, max(t) AS last_t FROM s_gr GROUP BY ALL) l USING (device_id, app, g)
)
SELECT s.session_id, s.first_event_at, s.device_id, s.app, s.status,
       make_timestamp(e.last_t) AS last_event_at, make_timestamp(e.next_t) AS next_session_at,
       e.next_t - e.last_t AS gap_us
FROM sessions s JOIN ext e USING (device_id, app, session_id, first_event_at)""")

SCREEN_TIME_DAILY_SQL = _q(SESSIONS_CTE, """
, pieces AS (
  SELECT device_id, CAST(d AS DATE) AS local_date, greatest(epoch_us(started_at), epoch_us(d)) AS lo,
         least(epoch_us(ended_at), epoch_us(d) + 86400000000) AS hi
  FROM (SELECT *, unnest(generate_series(date_trunc('day', started_at), ended_at - INTERVAL 1 MICROSECOND,
                                         INTERVAL 1 DAY)) AS d
        FROM sessions WHERE status = 'COMPLETED' AND duration_us > 0)
), edges AS (
  SELECT device_id, local_date, t, sum(step) AS step
  FROM (SELECT device_id, local_date, lo AS t, 1 AS step FROM pieces
        UNION ALL SELECT device_id, local_date, hi, -1 FROM pieces) GROUP BY ALL
), spans AS (
  SELECT device_id, local_date, sum(step) OVER w AS open, lead(t) OVER w - t AS us
  FROM edges WINDOW w AS (PARTITION BY device_id, local_date ORDER BY t)
)
SELECT device_id, local_date, CAST(sum(us) AS BIGINT) AS screen_us, CAST(sum(open * us) AS BIGINT) AS app_usage_us,
       CAST(max(open) AS INTEGER) AS max_open_apps
FROM spans WHERE open > 0 GROUP BY ALL""")

REPAIR_STORED_EVENTS_SQL = """
WITH fixed AS (
  SELECT *, lower(trim(app, E' \\t\\r\\n')) AS a, lower(trim(source, E' \\t\\r\\n')) AS s,
         lower(trim(device_id, E' \\t\\r\\n')) AS d, '[a-z0-9][a-z0-9._-]{0,99}' AS slug
  FROM app_events
), judged AS (
  SELECT *, CASE WHEN regexp_full_match(app, slug) AND regexp_full_match(source, slug)
                      AND regexp_full_match(device_id, slug) THEN 'CLEAN'
                 WHEN regexp_full_match(a, slug) AND regexp_full_match(s, slug) AND regexp_full_match(d, slug)
                 THEN 'REPAIRED' ELSE 'QUARANTINED' END AS status
  FROM fixed
)
SELECT event_id, occurred_at, event_type, CASE status WHEN 'REPAIRED' THEN a ELSE app END AS app,
       CASE status WHEN 'REPAIRED' THEN s ELSE source END AS source,
       CASE status WHEN 'REPAIRED' THEN d ELSE device_id END AS device_id, status
FROM judged"""

REFERENCE_SQL: dict[str, str] = {
    "screen_time_daily": SCREEN_TIME_DAILY_SQL,
    "repair_stored_events": REPAIR_STORED_EVENTS_SQL,
    "sessionize": SESSIONIZE_SQL,
    "incomplete_sessions": INCOMPLETE_SESSIONS_SQL,
    "sessions_between": SESSIONS_BETWEEN_SQL,
    "session_quality": SESSION_QUALITY_SQL,
    "session_length_stats": SESSION_LENGTH_STATS_SQL,
    "latest_session": LATEST_SESSION_SQL,
    "usage_minute": USAGE_MINUTE_SQL,
    "usage_hourly": USAGE_HOURLY_SQL,
    "usage_daily": USAGE_DAILY_SQL,
    "densify_daily": DENSIFY_DAILY_SQL,
    "peak_hour": PEAK_HOUR_SQL,
    "open_counts": OPEN_COUNTS_SQL,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY_SQL,
    "daily_anomalies": DAILY_ANOMALIES_SQL,
    "rolling_usage": ROLLING_USAGE_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "high_usage_days": HIGH_USAGE_DAYS_SQL,
    "night_usage": NIGHT_USAGE_SQL,
    "night_change": NIGHT_CHANGE_SQL,
    "forecast_moving_average": FORECAST_MOVING_AVERAGE_SQL,
    "abnormal_sessions": ABNORMAL_SESSIONS_SQL,
    "current_status": CURRENT_STATUS_SQL,
    "stored_row_counts": STORED_ROW_COUNTS_SQL,
    "recent_events": RECENT_EVENTS_SQL,
    "lookup_event": LOOKUP_EVENT_SQL,
    "apply_retention": APPLY_RETENTION_SQL,
    "anonymize_events": ANONYMIZE_EVENTS_SQL,
    "export_history": EXPORT_HISTORY_SQL,
    "late_events": LATE_EVENTS_SQL,
    "latency_stats": LATENCY_STATS_SQL,
    "usage_correlation": USAGE_CORRELATION_SQL,
    "throughput": THROUGHPUT_SQL,
    "usage_weekly": USAGE_WEEKLY_SQL,
    "session_gaps": SESSION_GAPS_SQL,
    "device_daily_summary": DEVICE_DAILY_SUMMARY_SQL,
    "app_daily_reach": APP_DAILY_REACH_SQL,
}
