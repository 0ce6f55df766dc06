-- Tracker staging table after a full build: exactly the normalized rows.
SELECT unit_id AS vehicleId, dateTime, driverId, gpsLongitude, gpsLatitude,
       speed AS vehicleSpeed, altitude AS vehicleAltitude, course AS vehicleCourse
FROM wialon_dump
