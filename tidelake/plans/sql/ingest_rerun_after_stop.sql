SELECT dataset, 'canonical' AS zone, count(*) FILTER (WHERE Corrupted IS NULL) AS rows FROM dataset_rows GROUP BY ALL
UNION ALL
SELECT dataset, 'error', count(*) FILTER (WHERE Corrupted IS NOT NULL) FROM dataset_rows GROUP BY ALL
