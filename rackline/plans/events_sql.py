r"""Reference SQL (DuckDB dialect) for event jobs, over the tables as views.

Tests run these next to the Spark jobs and compare results; each constant
states independently what the job of the same name returns. Rows that are
equal in event_id are copies, so ``SELECT DISTINCT`` removes them.
"""

JOB_OUTCOMES_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM job_events),
s AS (
  SELECT event_id, host, ts, direction,
         contains(lower(coalesce(output, '')), 'error') AS rejected,
         regexp_extract(output, '"([^"]*)"', 1) AS quoted
  FROM e WHERE phase = 'submit'),
j AS (
  SELECT *, CASE WHEN NOT rejected AND quoted <> ''
                 THEN regexp_extract(quoted, '(\S+)\s*$', 1) END AS job_id
  FROM s),
p AS (SELECT host, job_id, ts, upper(coalesce(output, '')) AS out FROM e WHERE phase = 'poll'),
d AS (
  SELECT j.event_id, min(p.ts) AS finished_at
  FROM j JOIN p ON p.host = j.host AND p.job_id = j.job_id
   AND p.ts >= j.ts AND p.ts <= j.ts + INTERVAL 600 SECOND
   AND contains(p.out, CASE j.direction WHEN 'export' THEN 'SYS043'
                                        WHEN 'import' THEN 'SYS053' END)
  GROUP BY j.event_id)
SELECT j.event_id, j.host, j.job_id,
       CASE WHEN j.rejected THEN 'rejected'
            WHEN d.finished_at IS NOT NULL THEN 'completed'
            ELSE 'timed_out' END AS outcome,
       d.finished_at
FROM j LEFT JOIN d USING (event_id)
"""

TOP_FAILING_SOURCES_SQL = """
WITH f AS (
  SELECT DISTINCT event_id, gateway, source_ip FROM auth_events
  WHERE failed AND NOT starts_with(source_ip, '127.')),
c AS (
  SELECT source_ip, count(*) AS failures, count(DISTINCT gateway) AS gateways
  FROM f GROUP BY source_ip)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, source_ip) AS INTEGER) AS rank,
       source_ip, failures, gateways
FROM c ORDER BY failures DESC, source_ip LIMIT 10
"""

AUTH_FAILURES_HOURLY_SQL = """
WITH e AS (SELECT DISTINCT event_id, gateway, source_ip, ts, failed FROM auth_events)
SELECT gateway, date_trunc('hour', ts) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (WHERE failed) AS failures,
       count(DISTINCT source_ip) FILTER (WHERE failed) AS sources
FROM e GROUP BY gateway, date_trunc('hour', ts)
"""

DISTINCT_SOURCES_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, gateway, source_ip, CAST(ts AS DATE) AS day FROM auth_events)
SELECT gateway, day, count(DISTINCT source_ip) AS sources, count(*) AS attempts
FROM e GROUP BY gateway, day
"""

VPN_CONFIG_HISTORY_SQL = """
SELECT version_id, project, file, ts AS valid_from,
       lead(ts) OVER w AS valid_to,
       coalesce(content <> lag(content) OVER w, TRUE) AS changed
FROM vpn_versions
WINDOW w AS (PARTITION BY project, file ORDER BY ts, version_id)
"""

BREACH_ALERTS_SQL = r"""
WITH logins AS (
    SELECT DISTINCT event_id, gateway, source_ip, ts, user_name, failed
    FROM auth_events WHERE source_ip NOT LIKE '127.%')
SELECT s.event_id, s.gateway, s.source_ip, s.ts, s.user_name, count(*) AS failures
FROM logins s JOIN logins f
  ON f.failed AND f.gateway = s.gateway AND f.source_ip = s.source_ip
 AND f.ts BETWEEN s.ts - INTERVAL 1 HOUR AND s.ts
WHERE NOT s.failed
GROUP BY ALL HAVING count(*) >= 6
"""
