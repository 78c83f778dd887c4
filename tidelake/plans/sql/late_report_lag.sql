SELECT state, CAST(CAST(landed_at AS DATE) - date AS INTEGER) AS lag_days, count(*) AS rows
FROM county_rows WHERE Corrupted IS NULL AND date IS NOT NULL
GROUP BY ALL
