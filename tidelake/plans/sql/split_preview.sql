SELECT side, CAST(rank AS INTEGER) AS rank, file_name, line_no, date, state, cases, Corrupted FROM (
    SELECT CASE WHEN Corrupted IS NULL THEN 'valid' ELSE 'corrupt' END AS side,
           row_number() OVER (PARTITION BY Corrupted IS NULL ORDER BY file_name, line_no) AS rank, *
    FROM state_rows
) WHERE rank <= 20
