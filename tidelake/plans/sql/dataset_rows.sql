-- Verdicts of the five CSV ingests side by side: dataset, product, lineage, verdict, reason.
SELECT 'covid_us_counties' AS dataset, 'us' AS product, file_name, line_no, landed_at, Corrupted, reason, field FROM county_rows
UNION ALL SELECT 'covid_us_states', 'us', file_name, line_no, landed_at, Corrupted, reason, field FROM state_rows
UNION ALL SELECT 'covid_us', 'us', file_name, line_no, landed_at, Corrupted, reason, field FROM national_rows
UNION ALL SELECT 'covid19_italy_province', 'italy', file_name, line_no, landed_at, Corrupted, reason, field FROM province_rows
UNION ALL SELECT 'covid19_italy_region', 'italy', file_name, line_no, landed_at, Corrupted, reason, field FROM region_rows
