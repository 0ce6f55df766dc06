-- Records per feed and dump day of the lookback window as of 2026-04-15 with n = 3.
SELECT feed, dump_date, count(*) AS records FROM (
    SELECT 'claas' AS feed, dump_date FROM claas_dump
    UNION ALL SELECT 'wialon', dump_date FROM wialon_dump
    UNION ALL SELECT 'fendt_signals', dump_date FROM fendt_signals
    UNION ALL SELECT 'fendt_gps', dump_date FROM fendt_gps
)
WHERE dump_date BETWEEN DATE '2026-04-12' AND DATE '2026-04-15'
GROUP BY feed, dump_date
