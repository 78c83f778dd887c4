SELECT state, date, CAST(sum(cases) AS BIGINT) AS county_cases, CAST(sum(deaths) AS BIGINT) AS county_deaths,
       count(*) AS reports
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fips, CASE WHEN fips IS NULL THEN state END, date
        ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM county_rows WHERE Corrupted IS NULL AND date IS NOT NULL AND state IS NOT NULL
) WHERE rn = 1
GROUP BY state, date
