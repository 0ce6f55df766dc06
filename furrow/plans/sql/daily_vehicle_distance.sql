-- Runs, kilometres and seconds in runs per vehicle, vendor and run start date.
SELECT date, vehicleId, vendor, count(*) AS runs, sum(distanceTraveledKm) AS km,
       sum(epoch(runEndDatetime) - epoch(runStartDatetime)) AS run_seconds
FROM runs GROUP BY date, vehicleId, vendor
