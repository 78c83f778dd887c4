WITH lines AS (
    SELECT 'covid_us_counties' AS dataset, line_no, line, landed_at FROM county_feed
    UNION ALL SELECT 'covid_us_states', line_no, line, landed_at FROM state_feed
    UNION ALL SELECT 'covid_us', line_no, line, landed_at FROM national_feed
    UNION ALL SELECT 'covid19_italy_province', line_no, line, landed_at FROM province_feed
    UNION ALL SELECT 'covid19_italy_region', line_no, line, landed_at FROM region_feed
),
skipped AS (
    SELECT dataset, CAST(landed_at AS DATE) AS landed_day, count(*) AS skipped FROM lines
    WHERE line_no = 1 OR regexp_replace(line, '\r$', '') = '' GROUP BY ALL
),
verdicts AS (
    SELECT dataset, CAST(landed_at AS DATE) AS landed_day,
           count(*) FILTER (WHERE Corrupted IS NULL) AS valid_rows, count(*) FILTER (WHERE Corrupted IS NOT NULL) AS corrupt_rows
    FROM dataset_rows GROUP BY ALL
)
SELECT COALESCE(s.dataset, v.dataset) AS dataset, COALESCE(s.landed_day, v.landed_day) AS landed_day,
       COALESCE(s.skipped, 0) AS skipped, COALESCE(v.valid_rows, 0) AS valid_rows, COALESCE(v.corrupt_rows, 0) AS corrupt_rows
FROM skipped s FULL OUTER JOIN verdicts v ON s.dataset = v.dataset AND s.landed_day = v.landed_day
