SELECT product, dataset, count(*) FILTER (WHERE Corrupted IS NULL) AS valid_rows,
       count(*) FILTER (WHERE Corrupted IS NOT NULL) AS corrupt_rows
FROM dataset_rows GROUP BY ALL
