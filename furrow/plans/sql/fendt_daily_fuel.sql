-- Fuel used per Fendt machine and UTC day from the cumulative fuel counter.
WITH r AS (
    SELECT machineId AS vehicleId, v."timestamp" AS ts, v."value" AS value
    FROM (SELECT machineId, d, unnest(d."values") AS v
          FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals))
    WHERE d."type" = 'TotalFuelUsed' AND v."value" IS NOT NULL AND machineId IS NOT NULL
)
SELECT vehicleId, CAST(timezone('UTC', to_timestamp(ts)) AS DATE) AS date, count(*) AS readings,
       min(value) AS counter_start, max(value) AS counter_end, max(value) - min(value) AS fuel_l
FROM r GROUP BY 1, 2
