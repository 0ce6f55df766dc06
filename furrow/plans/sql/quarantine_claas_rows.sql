-- Raw Claas rows failing a check, with the first failing check as the reason.
WITH r AS (
    SELECT SerialNumber, DateTime, dump_date,
           CASE
             WHEN SerialNumber IS NULL OR regexp_replace(SerialNumber, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = ''
               THEN 'null_serial'
             WHEN DateTime IS NULL THEN 'null_time'
             WHEN DateTime < TIMESTAMPTZ '2020-01-01 00:00:00+00'
               OR DateTime >= timezone('UTC', CAST(dump_date + 1 AS TIMESTAMP)) THEN 'time_out_of_range'
             WHEN (GpsLatitude IS NOT NULL AND (GpsLatitude < -90 OR GpsLatitude > 90))
               OR (GpsLongitude IS NOT NULL AND (GpsLongitude < -180 OR GpsLongitude > 180)) THEN 'bad_coordinates'
             WHEN GpsLongitude = 0 AND GpsLatitude = 0 THEN 'null_island'
           END AS reason
    FROM claas_dump
)
SELECT SerialNumber, DateTime, dump_date, reason FROM r WHERE reason IS NOT NULL
