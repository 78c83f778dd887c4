SELECT fips, date,
       CASE WHEN count(new_cases) OVER w > 0 THEN CAST(sum(new_cases) OVER w AS BIGINT) END AS new_cases_7d,
       CAST(count(new_cases) OVER w AS INTEGER) AS days_present,
       CASE WHEN count(new_cases) OVER w > 0 THEN sum(new_cases) OVER w / count(new_cases) OVER w END AS avg_7d
FROM county_daily
WINDOW w AS (PARTITION BY fips ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
