-- One national report per date: latest-landed file, then greatest line number.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY landed_at DESC, line_no DESC, file_name DESC) AS rn
    FROM national_rows WHERE Corrupted IS NULL AND date IS NOT NULL
) WHERE rn = 1
