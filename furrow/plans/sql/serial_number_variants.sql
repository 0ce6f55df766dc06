-- Claas serial numbers written in several ways (case or surrounding white space).
WITH v AS (
    SELECT SerialNumber AS variant, count(*) AS rows,
           upper(regexp_replace(SerialNumber, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS canonical
    FROM claas_dump WHERE SerialNumber IS NOT NULL GROUP BY SerialNumber
),
multi AS (SELECT canonical FROM v GROUP BY canonical HAVING count(*) >= 2)
SELECT v.variant, v.canonical, v.rows,
       EXISTS (SELECT 1 FROM wialon_mapping m WHERE m.telemetryId = v.variant) AS mapped
FROM v JOIN multi USING (canonical)
