-- Hour-meter at the start and end of each vehicle's UTC day.
SELECT vehicleId, vendor, CAST(timezone('UTC', dateTime) AS DATE) AS date,
       min(totalVehicleHours) AS hours_start, max(totalVehicleHours) AS hours_end,
       max(totalVehicleHours) - min(totalVehicleHours) AS hours_delta
FROM combined
WHERE dateTime IS NOT NULL AND vehicleId IS NOT NULL AND totalVehicleHours IS NOT NULL
GROUP BY 1, 2, 3
