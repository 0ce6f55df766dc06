-- Tracker rows reduced to the eight staging columns.
SELECT unit_id AS vehicleId, dateTime, driverId, gpsLongitude, gpsLatitude,
       speed AS vehicleSpeed, altitude AS vehicleAltitude, course AS vehicleCourse
FROM wialon_dump
