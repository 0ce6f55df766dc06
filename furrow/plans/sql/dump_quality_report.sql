-- Per feed and dump day: records, repeated records, records without vehicle or
-- time, and records whose UTC event date is before the dump date.
WITH claas AS (
    SELECT 'claas' AS feed, dump_date, count(*) AS n,
           max(CASE WHEN SerialNumber IS NULL OR DateTime IS NULL THEN 1 ELSE 0 END) AS nk,
           max(CASE WHEN CAST(timezone('UTC', DateTime) AS DATE) < dump_date THEN 1 ELSE 0 END) AS late
    FROM claas_dump
    GROUP BY dump_date, DateTime, SerialNumber, GpsLongitude, GpsLatitude, TotalWorkingHours, Engine_rpm,
             EngineLoad, FuelConsumption_l_h, SpeedGearbox_km_h, SpeedRadar_km_h, TempCoolant_C, PtoFront_rpm,
             PtoRear_rpm, GearShift, TempAmbient_C, ParkingBreakStatus, DifferentialLockStatus,
             AllWheelDriveStatus, CreeperStatus
),
wialon AS (
    SELECT 'wialon' AS feed, dump_date, count(*) AS n,
           max(CASE WHEN unit_id IS NULL OR dateTime IS NULL THEN 1 ELSE 0 END) AS nk,
           max(CASE WHEN CAST(timezone('UTC', dateTime) AS DATE) < dump_date THEN 1 ELSE 0 END) AS late
    FROM wialon_dump
    GROUP BY dump_date, unit_id, dateTime, driverId, gpsLongitude, gpsLatitude, speed, altitude, course, satellites
),
readings AS (
    SELECT dump_date, machineId, d."type" AS type, v."timestamp" AS ts, v."value" AS value
    FROM (SELECT dump_date, machineId, d, unnest(d."values") AS v
          FROM (SELECT dump_date, machineId, unnest(datas) AS d FROM fendt_signals))
),
sig AS (
    SELECT 'fendt_signals' AS feed, dump_date, count(*) AS n,
           max(CASE WHEN machineId IS NULL OR ts IS NULL THEN 1 ELSE 0 END) AS nk,
           max(CASE WHEN CAST(timezone('UTC', to_timestamp(ts)) AS DATE) < dump_date THEN 1 ELSE 0 END) AS late
    FROM readings GROUP BY dump_date, machineId, type, ts, value
),
fixes AS (
    SELECT dump_date, machineId, f.t AS t, f.lng AS lng, f.lat AS lat
    FROM (SELECT dump_date, machineId, unnest(route) AS f FROM fendt_gps)
),
gps AS (
    SELECT 'fendt_gps' AS feed, dump_date, count(*) AS n,
           max(CASE WHEN machineId IS NULL OR t IS NULL THEN 1 ELSE 0 END) AS nk,
           max(CASE WHEN CAST(timezone('UTC', to_timestamp(t)) AS DATE) < dump_date THEN 1 ELSE 0 END) AS late
    FROM fixes GROUP BY dump_date, machineId, t, lng, lat
),
g AS (SELECT * FROM claas UNION ALL SELECT * FROM wialon UNION ALL SELECT * FROM sig UNION ALL SELECT * FROM gps)
SELECT feed, dump_date, CAST(sum(n) AS BIGINT) AS records, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_records,
       CAST(sum(n * nk) AS BIGINT) AS null_key_records, CAST(sum(n * late) AS BIGINT) AS late_records
FROM g GROUP BY feed, dump_date
