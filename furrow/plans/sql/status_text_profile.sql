-- Each raw value of the two Claas status text columns with counts and normal form.
WITH v AS (
    SELECT 'AllWheelDriveStatus' AS column_name, AllWheelDriveStatus AS value FROM claas_dump
    UNION ALL
    SELECT 'CreeperStatus', CreeperStatus FROM claas_dump
),
g AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value)
SELECT column_name, value, rows,
       nullif(upper(regexp_replace(value, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS normalized,
       CAST(length(value) AS INTEGER) AS length
FROM g
