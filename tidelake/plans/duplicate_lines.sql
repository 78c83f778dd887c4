-- Data lines (not line 1 of a file, not blank after dropping a final carriage return)
-- delivered more than once in each CSV feed, with copies, files and first landing time.
WITH lines AS (
    SELECT 'covid_us_counties' AS dataset, file_name, line_no, landed_at, regexp_replace(line, '\r$', '') AS line FROM county_feed
    UNION ALL
    SELECT 'covid_us_states', file_name, line_no, landed_at, regexp_replace(line, '\r$', '') FROM state_feed
    UNION ALL
    SELECT 'covid_us', file_name, line_no, landed_at, regexp_replace(line, '\r$', '') FROM national_feed
    UNION ALL
    SELECT 'covid19_italy_province', file_name, line_no, landed_at, regexp_replace(line, '\r$', '') FROM province_feed
    UNION ALL
    SELECT 'covid19_italy_region', file_name, line_no, landed_at, regexp_replace(line, '\r$', '') FROM region_feed
)
SELECT dataset, line, count(*) AS copies, count(DISTINCT file_name) AS files, min(landed_at) AS first_landed_at
FROM lines
WHERE line_no > 1 AND line <> ''
GROUP BY dataset, line
HAVING count(*) >= 2
