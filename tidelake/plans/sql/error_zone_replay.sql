-- Lines quarantined under the first national schema, re-read under the newest one.
SELECT n.file_name, n.line_no, n.date, n.cases, n.deaths, n.confirmed_cases, n.confirmed_deaths,
       n.probable_cases, n.probable_deaths, n.Corrupted IS NULL AS recovered
FROM national_v1_rows o JOIN national_rows n USING (file_name, line_no)
WHERE o.Corrupted IS NOT NULL
