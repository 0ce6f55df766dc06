-- Active vehicles, runs and kilometres per day and maker.
SELECT date, vendor, count(DISTINCT vehicleId) AS vehicles, count(*) AS runs, sum(distanceTraveledKm) AS km,
       CASE WHEN count(DISTINCT vehicleId) > 0 THEN sum(distanceTraveledKm) / count(DISTINCT vehicleId) END AS avg_km_per_vehicle
FROM runs WHERE date IS NOT NULL GROUP BY date, vendor
