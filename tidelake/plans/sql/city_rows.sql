-- Tagged city records: one row per JSON object on a line (element 1, 2, ... for an array),
-- one corrupt row for any other non-blank line. Population must be a JSON integer within
-- 32 bits; DateCollected is M/d/yy with the year in 20yy.
WITH lines AS (
    SELECT file_name, line_no, landed_at, line,
           regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s*,$', '') AS body
    FROM city_feed
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND ((json_type(body) = 'OBJECT' AND body LIKE '%}')
                                           OR (json_type(body) = 'ARRAY' AND body LIKE '%]'))
                   THEN json_type(body) END AS kind
    FROM lines
),
items AS (
    SELECT file_name, line_no, landed_at, line, 1 AS element, CASE WHEN kind = 'OBJECT' THEN CAST(body AS JSON) END AS item
    FROM parsed WHERE kind IS DISTINCT FROM 'ARRAY'
    UNION ALL
    SELECT file_name, line_no, landed_at, line, CAST(e.pos AS INTEGER), e.item
    FROM parsed, LATERAL (SELECT unnest(CAST(body AS JSON[])) AS item, generate_subscripts(CAST(body AS JSON[]), 1) AS pos) e
    WHERE kind = 'ARRAY'
),
fields AS (
    SELECT *, json_type(item) = 'OBJECT' AS is_obj,
           json_type(item, '$.City') AS city_t, json_extract_string(item, '$.City') AS city_s,
           json_type(item, '$.Population') AS pop_t, json_extract_string(item, '$.Population') AS pop_s,
           json_type(item, '$.DateCollected') AS date_t, json_extract_string(item, '$.DateCollected') AS date_s
    FROM items
),
typed AS (
    SELECT *,
           city_t IS NULL OR city_t = 'NULL' AS city_absent,
           pop_t IS NULL OR pop_t = 'NULL' AS pop_absent,
           date_t IS NULL OR date_t = 'NULL' AS date_absent,
           CASE WHEN pop_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(pop_s AS INTEGER) END AS pop_v,
           CASE WHEN date_t = 'VARCHAR' AND regexp_full_match(date_s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN TRY_CAST(
               '20' || regexp_extract(date_s, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
               lpad(regexp_extract(date_s, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0') || '-' ||
               lpad(regexp_extract(date_s, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') AS DATE) END AS date_v
    FROM fields
),
verdict AS (
    SELECT *, NOT COALESCE(is_obj, false)
              OR (NOT city_absent AND city_t IN ('OBJECT', 'ARRAY'))
              OR (NOT pop_absent AND pop_v IS NULL)
              OR (NOT date_absent AND date_v IS NULL) AS bad
    FROM typed
)
SELECT file_name, line_no, element, landed_at,
       CASE WHEN NOT bad AND NOT city_absent THEN city_s END AS City,
       CASE WHEN NOT bad AND NOT pop_absent THEN pop_v END AS Population,
       CASE WHEN NOT bad AND NOT date_absent THEN date_v END AS DateCollected,
       bad AS corrupt,
       CASE WHEN bad THEN line END AS Corrupted
FROM verdict
