SELECT schema_id, product, dataset, version, CAST(u.pos AS INTEGER) AS position,
       json_extract_string(u.f, '$.name') AS field_name,
       CASE WHEN json_type(u.f, '$.type') = 'VARCHAR' THEN json_extract_string(u.f, '$.type') ELSE CAST(json_extract(u.f, '$.type') AS VARCHAR) END AS data_type,
       CAST(json_extract(u.f, '$.nullable') AS BOOLEAN) AS nullable,
       json_extract_string(u.f, '$.metadata.name') AS display_name, true AS accepted
FROM dataset_schemas,
     LATERAL (SELECT unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS f,
                     generate_subscripts(CAST(json_extract(schema_json, '$.fields') AS JSON[]), 1) AS pos) u
WHERE TRY_CAST(schema_json AS JSON) IS NOT NULL AND json_extract_string(schema_json, '$.type') = 'struct'
UNION ALL
SELECT schema_id, product, dataset, version, 0, NULL, NULL, NULL, NULL, false
FROM dataset_schemas
WHERE TRY_CAST(schema_json AS JSON) IS NULL OR json_extract_string(schema_json, '$.type') IS DISTINCT FROM 'struct'
