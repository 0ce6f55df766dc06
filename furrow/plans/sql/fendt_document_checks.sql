-- Problem documents per Fendt dump day; a document counts under each of its problems.
WITH docs AS (
    SELECT *, coalesce(list_sum(list_transform(datas, lambda x: coalesce(len(x."values"), 0))), 0) AS elements
    FROM fendt_signals
),
problems AS (
    SELECT dump_date, 'null_machine' AS problem FROM docs WHERE machineId IS NULL
    UNION ALL SELECT dump_date, 'null_datas' FROM docs WHERE datas IS NULL
    UNION ALL SELECT dump_date, 'empty_datas' FROM docs WHERE len(datas) = 0
    UNION ALL SELECT dump_date, 'null_count' FROM docs WHERE "count" IS NULL
    UNION ALL SELECT dump_date, 'count_mismatch' FROM docs WHERE "count" IS NOT NULL AND "count" <> elements
),
repeats AS (
    SELECT dump_date, sum(n - 1) AS documents
    FROM (SELECT dump_date, count(*) AS n FROM fendt_signals GROUP BY dump_date, machineId, "count", datas)
    WHERE n > 1 GROUP BY dump_date
)
SELECT dump_date, problem, count(*) AS documents FROM problems GROUP BY dump_date, problem
UNION ALL
SELECT dump_date, 'repeated_document', CAST(documents AS BIGINT) FROM repeats
