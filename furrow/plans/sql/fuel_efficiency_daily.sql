-- Litres per kilometre per Fendt machine and day with both fuel and run distance.
WITH f AS (
    SELECT machineId AS vehicleId, CAST(timezone('UTC', to_timestamp(v."timestamp")) AS DATE) AS date,
           max(v."value") - min(v."value") AS fuel_l
    FROM (SELECT machineId, d, unnest(d."values") AS v FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals))
    WHERE d."type" = 'TotalFuelUsed' AND v."value" IS NOT NULL AND machineId IS NOT NULL
    GROUP BY 1, 2
),
k AS (SELECT vehicleId, date, sum(distanceTraveledKm) AS km FROM runs WHERE vendor = 'fendt' GROUP BY vehicleId, date)
SELECT f.vehicleId, f.date, f.fuel_l, k.km, CASE WHEN k.km <> 0 THEN f.fuel_l / k.km END AS l_per_km
FROM f JOIN k ON k.vehicleId = CAST(f.vehicleId AS VARCHAR) AND k.date = f.date
