SELECT fips, date, cases, deaths,
       CASE WHEN cases > 0 AND deaths IS NOT NULL THEN CAST(deaths AS DOUBLE) / cases END AS fatality_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date DESC) AS rn FROM county_reports)
WHERE rn = 1
