-- Newest struct version of each dataset's stored schema, with its data field names in order.
SELECT dataset, list_filter(CAST(json_extract_string(schema_json, '$.fields[*].name') AS VARCHAR[]), lambda n: n <> 'Corrupted') AS names
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY version DESC) AS rn
    FROM dataset_schemas WHERE TRY_CAST(schema_json AS JSON) IS NOT NULL AND json_extract_string(schema_json, '$.type') = 'struct'
) WHERE rn = 1
