-- Trackers listed for several vehicles, and vehicles listed with several trackers.
WITH m AS (SELECT DISTINCT telemetryId, wialonVehicleId FROM wialon_mapping WHERE telemetryId IS NOT NULL)
SELECT 'tracker_shared' AS kind, CAST(wialonVehicleId AS VARCHAR) AS id, count(*) AS linked_count,
       list_sort(list(telemetryId)) AS linked
FROM m GROUP BY wialonVehicleId HAVING count(*) >= 2
UNION ALL
SELECT 'vehicle_multi', telemetryId, count(*), list_sort(list(CAST(wialonVehicleId AS VARCHAR)))
FROM m GROUP BY telemetryId HAVING count(*) >= 2
