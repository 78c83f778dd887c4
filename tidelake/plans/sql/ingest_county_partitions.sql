-- Second batch: files landed on or after 2021-06-01; its dates replace the first ingest's.
WITH valid AS (SELECT * FROM county_rows WHERE Corrupted IS NULL),
second AS (SELECT * FROM valid WHERE landed_at >= TIMESTAMP '2021-06-01 00:00:00')
SELECT date, country, state, fips, cases, deaths, confirmed_cases, confirmed_deaths, probable_cases, probable_deaths
FROM second
UNION ALL
SELECT date, country, state, fips, cases, deaths, confirmed_cases, confirmed_deaths, probable_cases, probable_deaths
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM second s WHERE s.date IS NOT DISTINCT FROM v.date)
