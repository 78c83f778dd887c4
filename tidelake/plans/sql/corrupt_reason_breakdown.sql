SELECT dataset, reason, field, count(*) AS rows FROM dataset_rows WHERE Corrupted IS NOT NULL GROUP BY ALL
