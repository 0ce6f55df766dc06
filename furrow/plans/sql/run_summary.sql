-- Run summary computed straight from the raw tables, for comparison with the
-- Spark job. One window over each vehicle's whole history, endpoints joined
-- back by row number. Times are compared as UTC instants.
WITH claas_rows AS (
    SELECT c.SerialNumber AS vehicleId,
           m.wialonVehicleId,
           c.DateTime AS dateTime,
           CAST(floor(epoch(c.DateTime)) AS BIGINT) AS ts,
           c.GpsLongitude AS lon,
           c.GpsLatitude AS lat,
           'claas' AS vendor
    FROM claas_dump c
    LEFT JOIN wialon_mapping m ON m.telemetryId = c.SerialNumber
),
series AS (
    SELECT machineId, unnest(datas) AS d FROM fendt_signals
),
readings AS (
    SELECT machineId AS vehicleId, v."timestamp" AS ts
    FROM (SELECT machineId, unnest(d."values") AS v FROM series)
    WHERE v."value" IS NOT NULL
),
fixes AS (
    SELECT DISTINCT machineId AS vehicleId, f.t AS ts, f.lng AS lon, f.lat AS lat
    FROM (SELECT machineId, unnest(route) AS f FROM fendt_gps)
    WHERE f.lng IS NOT NULL
),
fendt_instants AS (
    SELECT DISTINCT r.vehicleId, r.ts, f.lon, f.lat
    FROM readings r
    LEFT JOIN fixes f ON f.vehicleId = r.vehicleId AND f.ts = r.ts
),
fendt_rows AS (
    SELECT CAST(i.vehicleId AS VARCHAR) AS vehicleId,
           m.wialonVehicleId,
           to_timestamp(i.ts) AS dateTime,
           i.ts,
           i.lon,
           i.lat,
           'fendt' AS vendor
    FROM fendt_instants i
    LEFT JOIN wialon_mapping m ON m.telemetryId = CAST(i.vehicleId AS VARCHAR)
),
maker_rows AS (
    SELECT * FROM fendt_rows
    UNION ALL
    SELECT * FROM claas_rows
),
events AS (
    SELECT u.vehicleId, u.vendor, u.ts, u.dateTime, u.lon, u.lat
    FROM maker_rows u
    LEFT JOIN wialon_dump w ON w.unit_id = u.wialonVehicleId AND w.dateTime = u.dateTime
),
ordered AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(ts) OVER w AS prev_ts,
           lag(lon) OVER w AS prev_lon,
           lag(lat) OVER w AS prev_lat
    FROM events
    WINDOW w AS (PARTITION BY vehicleId
                 ORDER BY ts ASC NULLS FIRST, dateTime ASC NULLS FIRST, lon ASC NULLS FIRST,
                          lat ASC NULLS FIRST, vendor ASC NULLS FIRST)
),
flagged AS (
    SELECT *,
           (rn = 1 OR ts IS NULL OR prev_ts IS NULL OR ts - prev_ts > 900) AS is_new
    FROM ordered
),
numbered AS (
    SELECT *,
           sum(CASE WHEN is_new THEN 1 ELSE 0 END)
               OVER (PARTITION BY vehicleId ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS run_no,
           sin(radians(lat - prev_lat) / 2) * sin(radians(lat - prev_lat) / 2)
               + cos(radians(prev_lat)) * cos(radians(lat))
                 * sin(radians(lon - prev_lon) / 2) * sin(radians(lon - prev_lon) / 2) AS h
    FROM flagged
),
segments AS (
    SELECT *,
           CASE WHEN is_new THEN 0.0
                ELSE 2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) END AS metres
    FROM numbered
),
runs AS (
    SELECT vehicleId, run_no, min(rn) AS first_rn, max(rn) AS last_rn, sum(metres) AS metres
    FROM segments
    GROUP BY vehicleId, run_no
)
SELECT CAST(timezone('UTC', s.dateTime) AS DATE) AS date,
       r.vehicleId,
       s.dateTime AS runStartDatetime,
       e.dateTime AS runEndDatetime,
       CASE WHEN s.lon IS NOT NULL AND s.lat IS NOT NULL
            THEN {'lon': s.lon, 'lat': s.lat} END AS runStartPoint,
       CASE WHEN e.lon IS NOT NULL AND e.lat IS NOT NULL
            THEN {'lon': e.lon, 'lat': e.lat} END AS runEndPoint,
       r.metres / 1000.0 AS distanceTraveledKm,
       s.vendor
FROM runs r
JOIN segments s ON s.vehicleId IS NOT DISTINCT FROM r.vehicleId AND s.rn = r.first_rn
JOIN segments e ON e.vehicleId IS NOT DISTINCT FROM r.vehicleId AND e.rn = r.last_rn
