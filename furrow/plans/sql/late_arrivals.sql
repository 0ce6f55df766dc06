-- Records per feed by days between the event's UTC date and its dump date.
WITH recs AS (
    SELECT 'claas' AS feed, dump_date, DateTime AS t FROM claas_dump
    UNION ALL SELECT 'wialon', dump_date, dateTime FROM wialon_dump
    UNION ALL
    SELECT 'fendt_signals', dump_date, to_timestamp(v."timestamp")
    FROM (SELECT dump_date, unnest(d."values") AS v
          FROM (SELECT dump_date, unnest(datas) AS d FROM fendt_signals))
    UNION ALL
    SELECT 'fendt_gps', dump_date, to_timestamp(f.t)
    FROM (SELECT dump_date, unnest(route) AS f FROM fendt_gps)
)
SELECT feed, CAST(date_diff('day', CAST(timezone('UTC', t) AS DATE), dump_date) AS INTEGER) AS lateness_days,
       count(*) AS records
FROM recs WHERE t IS NOT NULL
GROUP BY 1, 2
