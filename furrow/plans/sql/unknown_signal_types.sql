-- Fendt signal types outside the catalog, with a case- and space-insensitive match.
WITH s AS (
    SELECT machineId, d."type" AS type, coalesce(len(d."values"), 0) AS n
    FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals)
),
u AS (
    SELECT type, count(DISTINCT machineId) AS machines, sum(n) AS readings
    FROM s WHERE type IS NULL OR type NOT IN (SELECT "type" FROM signal_catalog)
    GROUP BY type
)
SELECT u.type, u.machines, CAST(u.readings AS BIGINT) AS readings, c."type" AS catalog_match
FROM u LEFT JOIN signal_catalog c
  ON lower(trim(c."type")) = lower(regexp_replace(u.type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
