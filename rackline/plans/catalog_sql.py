"""Reference SQL (DuckDB dialect) for catalog jobs, over the tables as views.

Tests run these next to the Spark jobs and compare results; each constant
states independently what the job of the same name returns.
"""

TRIM = r"regexp_replace({x}, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g')"
NAME_OK = r"regexp_full_match({x}, '[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?')"

VALIDATE_PROJECT_NAMES_SQL = f"""
SELECT request_id, {TRIM.format(x='name')} AS name,
       CAST(CASE WHEN name IS NOT NULL AND {NAME_OK.format(x=TRIM.format(x='name'))}
                 THEN 0 ELSE 3 END AS INTEGER) AS code
FROM project_requests
"""

FREE_SLOTS_SQL = """
SELECT slot_id, ip FROM slots
WHERE NOT ignored AND slot_id NOT IN (SELECT slot_id FROM instances WHERE slot_id IS NOT NULL)
"""

ALLOCATE_SLOTS_SQL = f"""
WITH c AS (
  SELECT request_id, submitted_at, {TRIM.format(x='name')} AS name
  FROM project_requests WHERE op = 'create'),
v AS (
  SELECT *, CASE WHEN name IS NOT NULL AND {NAME_OK.format(x='name')} THEN 0 ELSE 3 END AS code0,
         lower(name) AS k
  FROM c),
ex AS (
  SELECT DISTINCT lower({TRIM.format(x='g.name')}) AS k FROM conn_groups g
  WHERE g.parent_id IN (SELECT group_id FROM conn_groups WHERE parent_id IS NULL)),
cand AS (
  SELECT request_id, submitted_at,
         row_number() OVER (PARTITION BY k ORDER BY submitted_at, request_id) AS rn
  FROM v WHERE code0 = 0 AND k NOT IN (SELECT k FROM ex WHERE k IS NOT NULL)),
acc AS (
  SELECT request_id, row_number() OVER (ORDER BY submitted_at, request_id) AS kk
  FROM cand WHERE rn = 1),
fr AS (
  SELECT slot_id, ip, row_number() OVER (ORDER BY slot_id) AS kk FROM slots
  WHERE NOT ignored AND slot_id NOT IN (SELECT slot_id FROM instances WHERE slot_id IS NOT NULL)),
al AS (SELECT acc.request_id, fr.slot_id, fr.ip, TRUE AS cand FROM acc LEFT JOIN fr USING (kk))
SELECT v.request_id, v.name, al.slot_id, al.ip,
       CAST(CASE WHEN code0 = 3 THEN 3 WHEN al.slot_id IS NOT NULL THEN 0 ELSE 2 END AS INTEGER)
         AS code,
       CASE WHEN code0 = 3 THEN 'invalid project name'
            WHEN al.slot_id IS NOT NULL THEN 'allocated'
            WHEN al.cand THEN 'no free slot left'
            ELSE 'project name already exists or was requested earlier' END AS reason
FROM v LEFT JOIN al USING (request_id)
"""

ASSIGN_IDS_SQL = f"""
WITH a AS ({ALLOCATE_SLOTS_SQL})
SELECT request_id,
       (SELECT coalesce(max(group_id), 0) FROM conn_groups)
         + row_number() OVER (ORDER BY slot_id) AS group_id
FROM a WHERE code = 0
"""

PROJECT_SLOTS_SQL = """
SELECT g.group_id, g.name AS project, s.slot_id, s.ip, s.environment
FROM conn_groups g
JOIN instances i ON i.group_id = g.group_id
JOIN slots s ON s.slot_id = i.slot_id
WHERE g.parent_id IN (SELECT group_id FROM conn_groups WHERE parent_id IS NULL)
"""

DEFAULT_SLOT_SETTINGS_SQL = """
SELECT slot_id, ip, environment FROM slots WHERE slot_id IN (SELECT slot_id FROM default_slot)
"""

DEFAULT_PROJECT_SQL = """
SELECT group_id, name FROM conn_groups
WHERE group_id IN (SELECT group_id FROM instances
                   WHERE slot_id IN (SELECT slot_id FROM default_slot))
"""

SLOTS_BY_ADDRESS_SQL = """
WITH a AS (SELECT DISTINCT value AS ip FROM conn_params WHERE name = 'hostname' AND value IS NOT NULL)
SELECT a.ip, min(s.slot_id) AS slot_id, CAST(count(s.slot_id) AS BIGINT) AS matches
FROM a LEFT JOIN slots s ON s.ip = a.ip
GROUP BY a.ip
"""

SLOT_POOL_UTILIZATION_SQL = """
WITH m AS (
  SELECT array_to_string(string_split(ip, '.')[1:3], '.') AS prefix, ignored,
         slot_id IN (SELECT slot_id FROM instances WHERE slot_id IS NOT NULL) AS in_use
  FROM slots)
SELECT prefix, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE ignored) AS BIGINT) AS ignored,
       CAST(count(*) FILTER (WHERE in_use) AS BIGINT) AS in_use,
       CAST(count(*) FILTER (WHERE NOT ignored AND NOT in_use) AS BIGINT) AS free
FROM m GROUP BY prefix
"""

_PAIRS = r"""regexp_extract_all(environment, '([^\s="]+)="([^"]*)"', {g})"""

EXTRACT_SLOT_SETTING_SQL = f"""
WITH p AS (SELECT slot_id, {_PAIRS.format(g=1)} AS ks, {_PAIRS.format(g=2)} AS vs FROM slots)
SELECT slot_id,
       CASE WHEN list_position(ks, 'PAGW_MGMT_VLAN') IS NOT NULL
            THEN vs[list_position(ks, 'PAGW_MGMT_VLAN')] END AS value
FROM p
"""

DECODE_SLOT_SETTINGS_SQL = f"""
WITH p AS (
  SELECT slot_id, ip, {_PAIRS.format(g=1)} AS ks, {_PAIRS.format(g=2)} AS vs FROM slots),
e AS (
  SELECT slot_id, 0 AS pos, 'PAGW_ADDRESS' AS key, ip AS value,
         list_contains(ks, 'PAGW_PASSWORD') AS flagged FROM p
  UNION ALL
  SELECT slot_id, i AS pos, ks[i] AS key, vs[i] AS value,
         list_contains(ks, 'PAGW_PASSWORD') AS flagged
  FROM (SELECT *, unnest(range(1, len(ks) + 1)) AS i FROM p)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY slot_id, key ORDER BY pos DESC) AS rn
  FROM e WHERE key <> 'PAGW_PASSWORD')
SELECT slot_id, key, value, flagged FROM r WHERE rn = 1
"""

ENCODE_SLOT_SETTINGS_SQL = f"""
WITH d AS ({DECODE_SLOT_SETTINGS_SQL})
SELECT slot_id,
       coalesce(string_agg(CASE WHEN starts_with(key, 'PAGW_')
                                 AND key NOT IN ('PAGW_PASSWORD', 'PAGW_ADDRESS',
                                                 'PAGW_ADDRESS_RANGE_IN_PRIPS_FORMAT')
                                THEN key || '="' || value || '" ' END, ''
                           ORDER BY key COLLATE "C"), '') AS environment
FROM d GROUP BY slot_id
"""

CHECK_CONSTRAINTS_SQL = """
WITH parts AS (
  SELECT 'slots' AS table_name, 'primary_key' AS rule, CAST(slot_id AS VARCHAR) AS key, count(*) AS n
    FROM slots GROUP BY slot_id HAVING count(*) > 1
  UNION ALL SELECT 'conn_groups', 'primary_key', CAST(group_id AS VARCHAR), count(*)
    FROM conn_groups GROUP BY group_id HAVING count(*) > 1
  UNION ALL SELECT 'connections', 'primary_key', CAST(connection_id AS VARCHAR), count(*)
    FROM connections GROUP BY connection_id HAVING count(*) > 1
  UNION ALL SELECT 'conn_params', 'primary_key',
         coalesce(CAST(connection_id AS VARCHAR), 'NULL') || '|' || coalesce(name, 'NULL'), count(*)
    FROM conn_params GROUP BY connection_id, name HAVING count(*) > 1
  UNION ALL SELECT 'instances', 'unique', CAST(slot_id AS VARCHAR), count(*)
    FROM instances WHERE slot_id IS NOT NULL GROUP BY slot_id HAVING count(*) > 1
  UNION ALL SELECT 'instances', 'unique', CAST(group_id AS VARCHAR), count(*)
    FROM instances WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1
  UNION ALL SELECT 'slots', 'not_null', coalesce(CAST(slot_id AS VARCHAR), 'NULL'), count(*)
    FROM slots WHERE slot_id IS NULL OR ip IS NULL OR ignored IS NULL OR environment IS NULL
    GROUP BY 3
  UNION ALL SELECT 'instances', 'not_null', coalesce(CAST(slot_id AS VARCHAR), 'NULL'), count(*)
    FROM instances WHERE slot_id IS NULL OR group_id IS NULL GROUP BY 3
  UNION ALL SELECT 'default_slot', 'not_null', 'NULL', count(*)
    FROM default_slot WHERE slot_id IS NULL GROUP BY 3
  UNION ALL SELECT 'connections', 'not_null', coalesce(CAST(connection_id AS VARCHAR), 'NULL'), count(*)
    FROM connections WHERE name IS NULL GROUP BY 3
  UNION ALL SELECT 'slots', 'length', ip, count(*) FROM slots WHERE length(ip) > 15 GROUP BY ip
  UNION ALL SELECT 'slots', 'length', environment, count(*) FROM slots
    WHERE length(environment) > 5000 GROUP BY environment
  UNION ALL SELECT 'instances', 'foreign_key', CAST(slot_id AS VARCHAR), count(*) FROM instances
    WHERE slot_id IS NOT NULL AND slot_id NOT IN (SELECT slot_id FROM slots WHERE slot_id IS NOT NULL)
    GROUP BY slot_id
  UNION ALL SELECT 'instances', 'foreign_key', CAST(group_id AS VARCHAR), count(*) FROM instances
    WHERE group_id IS NOT NULL
      AND group_id NOT IN (SELECT group_id FROM conn_groups WHERE group_id IS NOT NULL)
    GROUP BY group_id
  UNION ALL SELECT 'default_slot', 'foreign_key', CAST(slot_id AS VARCHAR), count(*) FROM default_slot
    WHERE slot_id IS NOT NULL AND slot_id NOT IN (SELECT slot_id FROM slots WHERE slot_id IS NOT NULL)
    GROUP BY slot_id
  UNION ALL SELECT 'conn_groups', 'foreign_key', CAST(parent_id AS VARCHAR), count(*) FROM conn_groups
    WHERE parent_id IS NOT NULL
      AND parent_id NOT IN (SELECT group_id FROM conn_groups WHERE group_id IS NOT NULL)
    GROUP BY parent_id
  UNION ALL SELECT 'connections', 'foreign_key', CAST(group_id AS VARCHAR), count(*) FROM connections
    WHERE group_id IS NOT NULL
      AND group_id NOT IN (SELECT group_id FROM conn_groups WHERE group_id IS NOT NULL)
    GROUP BY group_id
  UNION ALL SELECT 'conn_params', 'foreign_key', CAST(connection_id AS VARCHAR), count(*)
    FROM conn_params WHERE connection_id IS NOT NULL AND connection_id NOT IN
      (SELECT connection_id FROM connections WHERE connection_id IS NOT NULL)
    GROUP BY connection_id
  UNION ALL SELECT 'default_slot', 'one_row', '*', count(*) FROM default_slot
    HAVING count(*) <> 1)
SELECT table_name, rule, key, CAST(sum(n) AS BIGINT) AS n FROM parts GROUP BY table_name, rule, key
"""

LOAD_CATALOG_SQL = """
SELECT 'slots' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE slot_id IS NULL) AS BIGINT) AS rejected FROM slots
UNION ALL SELECT 'instances', count(*), count(*) FILTER (WHERE slot_id IS NULL OR group_id IS NULL)
  FROM instances
UNION ALL SELECT 'default_slot', count(*), count(*) FILTER (WHERE slot_id IS NULL) FROM default_slot
UNION ALL SELECT 'conn_groups', count(*), count(*) FILTER (WHERE group_id IS NULL) FROM conn_groups
UNION ALL SELECT 'connections', count(*), count(*) FILTER (WHERE connection_id IS NULL)
  FROM connections
UNION ALL SELECT 'conn_params', count(*), count(*) FILTER (WHERE connection_id IS NULL)
  FROM conn_params
"""

BUILD_TOOLBOXES_SQL = r"""
WITH roots AS (SELECT group_id FROM conn_groups WHERE parent_id IS NULL),
held AS (
  SELECT i.group_id, min(s.slot_id) AS slot_id FROM instances i JOIN slots s ON s.slot_id = i.slot_id
  GROUP BY i.group_id),
p AS (
  SELECT g.group_id AS project_group_id, s.ip
  FROM conn_groups g JOIN held h ON h.group_id = g.group_id JOIN slots s ON s.slot_id = h.slot_id
  WHERE g.parent_id IN (SELECT group_id FROM roots)),
t AS (SELECT * FROM (VALUES ('ARP Scan', 'arpscan'), ('Wireguard VPN', 'wireguard'),
                            ('PPTP VPN', 'pptp')) AS t(connection_name, username)),
have AS (
  SELECT DISTINCT b.parent_id AS project_group_id, c.name AS connection_name, h.value AS ip
  FROM conn_groups b JOIN connections c ON c.group_id = b.group_id AND c.protocol = 'ssh'
  JOIN conn_params h ON h.connection_id = c.connection_id AND h.name = 'hostname'
  WHERE b.name = 'Project toolbox')
SELECT p.project_group_id, t.connection_name, p.ip AS hostname, 22 AS port, t.username,
       EXISTS (SELECT 1 FROM have WHERE have.project_group_id = p.project_group_id
               AND have.connection_name = t.connection_name AND have.ip = p.ip) AS present
FROM p CROSS JOIN t
"""
