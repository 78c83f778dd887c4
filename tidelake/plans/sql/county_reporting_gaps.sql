SELECT fips, date + 1 AS gap_start, next_date - 1 AS gap_end, CAST(next_date - date - 1 AS INTEGER) AS days
FROM (SELECT fips, date, lead(date) OVER (PARTITION BY fips ORDER BY date) AS next_date FROM county_reports)
WHERE next_date - date > 1
