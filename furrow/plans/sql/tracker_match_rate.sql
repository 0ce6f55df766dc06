-- Share of maker rows with a tracker row of the same tracker and exact instant.
SELECT u.vendor, u.vehicleId, count(*) AS rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM wialon_dump w
                                      WHERE w.unit_id = u.wialonVehicleId AND w.dateTime = u.dateTime)) AS matched_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM wialon_dump w
                                      WHERE w.unit_id = u.wialonVehicleId AND w.dateTime = u.dateTime)) / count(*) AS match_share
FROM unioned u GROUP BY u.vendor, u.vehicleId
