SELECT fips, count(DISTINCT country) AS names, count(DISTINCT state) AS states, count(*) AS rows
FROM county_rows WHERE Corrupted IS NULL AND fips IS NOT NULL
GROUP BY fips
HAVING count(DISTINCT country) > 1 OR count(DISTINCT state) > 1
