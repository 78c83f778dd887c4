WITH structs AS (
    SELECT dataset, version, schema_json FROM dataset_schemas
    WHERE TRY_CAST(schema_json AS JSON) IS NOT NULL AND json_extract_string(schema_json, '$.type') = 'struct'
),
fields AS (
    SELECT dataset, version, u.pos, json_extract_string(u.f, '$.name') AS field_name,
           CASE WHEN json_type(u.f, '$.type') = 'VARCHAR' THEN json_extract_string(u.f, '$.type')
                ELSE CAST(json_extract(u.f, '$.type') AS VARCHAR) END AS data_type
    FROM structs, LATERAL (SELECT unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS f,
                                  generate_subscripts(CAST(json_extract(schema_json, '$.fields') AS JSON[]), 1) AS pos) u
),
pairs AS (
    SELECT * FROM (SELECT dataset, version, lag(version) OVER (PARTITION BY dataset ORDER BY version) AS older FROM structs)
    WHERE older IS NOT NULL
),
newer AS (SELECT p.dataset, p.version, f.field_name, f.pos, f.data_type FROM pairs p JOIN fields f ON f.dataset = p.dataset AND f.version = p.version),
older AS (SELECT p.dataset, p.version, f.field_name, f.pos, f.data_type FROM pairs p JOIN fields f ON f.dataset = p.dataset AND f.version = p.older)
SELECT * FROM (
    SELECT COALESCE(n.dataset, o.dataset) AS dataset, COALESCE(n.version, o.version) AS version,
           COALESCE(n.field_name, o.field_name) AS field_name,
           CASE WHEN o.field_name IS NULL THEN 'added' WHEN n.field_name IS NULL THEN 'removed'
                WHEN n.data_type <> o.data_type THEN 'retyped' WHEN n.pos <> o.pos THEN 'moved' END AS change
    FROM newer n FULL OUTER JOIN older o ON n.dataset = o.dataset AND n.version = o.version AND n.field_name = o.field_name
) WHERE change IS NOT NULL
