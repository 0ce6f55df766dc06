-- One row per non-null Fendt reading.
SELECT machineId AS vehicleId, d."type" AS type, d.signalGroup, d.unit,
       v."timestamp" AS "timestamp", to_timestamp(v."timestamp") AS dateTime, v."value" AS value
FROM (SELECT machineId, d, unnest(d."values") AS v
      FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals))
WHERE v."value" IS NOT NULL
