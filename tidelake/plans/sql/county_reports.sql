-- One county report per fips and date: the row of the latest-landed file, then the
-- greatest file name, then the greatest line number.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fips, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM county_rows WHERE Corrupted IS NULL AND date IS NOT NULL AND fips IS NOT NULL
) WHERE rn = 1
