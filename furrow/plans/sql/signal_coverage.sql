-- Readings, empty readings and time span per Fendt machine and signal type.
WITH r AS (
    SELECT machineId, d."type" AS type, v."timestamp" AS ts, v."value" AS value
    FROM (SELECT machineId, d, unnest(d."values") AS v
          FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals))
)
SELECT machineId, type, count(*) AS readings, count(*) - count(value) AS null_values,
       to_timestamp(min(ts)) AS first_seen, to_timestamp(max(ts)) AS last_seen,
       type IN (SELECT "type" FROM signal_catalog) AS in_catalog
FROM r GROUP BY machineId, type
