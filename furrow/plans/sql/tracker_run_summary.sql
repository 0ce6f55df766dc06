-- Runs of each tracker's own rows, with distance from tracker positions.
WITH o AS (
    SELECT unit_id, dateTime, gpsLongitude AS lon, gpsLatitude AS lat,
           lag(dateTime) OVER w AS pdt, lag(gpsLongitude) OVER w AS plon, lag(gpsLatitude) OVER w AS plat,
           row_number() OVER w AS rn
    FROM wialon_dump
    WINDOW w AS (PARTITION BY unit_id ORDER BY dateTime NULLS FIRST, gpsLongitude NULLS FIRST, gpsLatitude NULLS FIRST)
),
f AS (
    SELECT *, (rn = 1 OR dateTime IS NULL OR pdt IS NULL OR epoch(dateTime) - epoch(pdt) > 900) AS is_new,
           sin(radians(lat - plat) / 2) ^ 2 + cos(radians(plat)) * cos(radians(lat)) * sin(radians(lon - plon) / 2) ^ 2 AS h
    FROM o
),
n AS (
    SELECT *, sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY unit_id ORDER BY rn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no,
           CASE WHEN is_new THEN 0.0 ELSE 2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) END AS m
    FROM f
)
SELECT unit_id, CAST(timezone('UTC', first(dateTime ORDER BY rn)) AS DATE) AS date,
       first(dateTime ORDER BY rn) AS runStart, last(dateTime ORDER BY rn) AS runEnd,
       count(*) AS points, sum(m) / 1000.0 AS km
FROM n GROUP BY unit_id, run_no
