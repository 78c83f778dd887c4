SELECT file_name, line_no, date, state, fips, landed_at, CAST(CAST(landed_at AS DATE) - date AS INTEGER) AS lag_days
FROM county_rows
WHERE Corrupted IS NULL AND date IS NOT NULL AND CAST(landed_at AS DATE) - date >= 15
