-- The ten farthest-travelled vehicles of each day.
WITH d AS (
    SELECT date, vehicleId, vendor, sum(distanceTraveledKm) AS km
    FROM runs WHERE date IS NOT NULL AND vehicleId IS NOT NULL GROUP BY date, vehicleId, vendor
),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY km DESC, vehicleId, vendor) AS rn FROM d)
SELECT date, CAST(rn AS INTEGER) AS rank, vehicleId, vendor, km FROM r WHERE rn <= 10
