"""Reference SQL (DuckDB dialect) for inventory jobs, over the tables as views.

Tests run these next to the Spark jobs and compare results; each constant
states independently what the job of the same name returns.
"""

CAPTURE_FRESHNESS_SQL = """
WITH l AS (SELECT host, kind, max(ts) AS latest_ts FROM captures GROUP BY host, kind),
n AS (SELECT max(ts) AS now FROM captures)
SELECT host, kind, latest_ts,
       CAST((epoch_us(now) - epoch_us(latest_ts)) // 1000000 AS BIGINT) AS age_s,
       epoch_us(now) - epoch_us(latest_ts) > 86400000000 AS stale
FROM l, n
"""

CONFIRM_SETTING_CHANGES_SQL = r"""
WITH words AS (
    SELECT DISTINCT capture_id, host, kind, ts, coalesce(output, '') AS output,
           regexp_split_to_array(trim(command, E' \t\r\n'), '\s+') AS w
    FROM captures WHERE kind IN ('command_reply', 'setting_get')),
steps AS (
    SELECT capture_id, host, ts, output, w[3] AS setting, w[4] AS value,
           kind = 'command_reply' AS is_write
    FROM words
    WHERE w[1] = 'racadm' AND ((kind = 'command_reply' AND len(w) = 4 AND w[2] = 'set')
                            OR (kind = 'setting_get' AND len(w) = 3 AND w[2] = 'get'))),
later AS (
    SELECT w.capture_id, min(row(s.ts, s.capture_id)) AS at
    FROM steps w JOIN steps s USING (host, setting)
    WHERE w.is_write AND row(s.ts, s.capture_id) > row(w.ts, w.capture_id)
    GROUP BY ALL)
SELECT w.capture_id, w.host, w.setting, w.value,
       contains(lower(regexp_extract(rtrim(w.output, E'\r\n'), '[^\n]*$')), 'success')
           AS acknowledged,
       r.capture_id AS read_id,
       CASE WHEN r.capture_id IS NULL THEN NULL
            WHEN w.value = '1' THEN contains(r.output, 'Enabled')
            WHEN w.value = '0' THEN contains(r.output, 'Disabled') END AS confirmed
FROM steps w LEFT JOIN later l ON l.capture_id = w.capture_id
LEFT JOIN steps r ON row(r.ts, r.capture_id) = l.at AND NOT r.is_write
WHERE w.is_write
"""
