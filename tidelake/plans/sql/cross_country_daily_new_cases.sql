SELECT date AS day, 'US' AS country, new_cases FROM national_daily
UNION ALL
SELECT day, 'ITA', CAST(sum(NewPositiveCases) AS BIGINT) FROM region_reports GROUP BY day
