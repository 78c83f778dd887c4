-- One state report per state and date: latest-landed file, then file name, then line.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY state, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM state_rows WHERE Corrupted IS NULL AND date IS NOT NULL AND state IS NOT NULL
) WHERE rn = 1
