SELECT region_code, week_start, new_positive, new_tests,
       CASE WHEN new_tests > 0 THEN new_positive / new_tests END AS positivity
FROM (
    SELECT region_code, week_start, new_positive,
           CAST(last_tests AS BIGINT) - last_value(last_tests IGNORE NULLS) OVER (
               PARTITION BY region_code ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS new_tests
    FROM (
        SELECT RegionCode AS region_code, CAST(date_trunc('week', day) AS DATE) AS week_start,
               CAST(sum(NewPositiveCases) AS BIGINT) AS new_positive,
               arg_max(TestsPerformed, day) FILTER (WHERE TestsPerformed IS NOT NULL) AS last_tests
        FROM region_reports GROUP BY ALL
    )
)
