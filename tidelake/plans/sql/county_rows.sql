-- Tagged county rows: every data line of county_feed (not line 1, not blank after dropping a final carriage return) typed by position, with the corrupt line text and the reason.
SELECT file_name, line_no, landed_at,
       CASE WHEN NOT bad THEN v1 END AS date,
       CASE WHEN NOT bad THEN t2 END AS country,
       CASE WHEN NOT bad THEN t3 END AS state,
       CASE WHEN NOT bad THEN v4 END AS fips,
       CASE WHEN NOT bad THEN v5 END AS cases,
       CASE WHEN NOT bad THEN v6 END AS deaths,
       CASE WHEN NOT bad THEN v7 END AS confirmed_cases,
       CASE WHEN NOT bad THEN v8 END AS confirmed_deaths,
       CASE WHEN NOT bad THEN v9 END AS probable_cases,
       CASE WHEN NOT bad THEN v10 END AS probable_deaths,
       CASE WHEN bad THEN body END AS Corrupted,
       CASE WHEN NOT count_ok THEN 'field_count' WHEN bad THEN 'type' END AS reason,
       CASE WHEN count_ok AND bad THEN CASE WHEN t1 IS NOT NULL AND v1 IS NULL THEN 'date' WHEN t4 IS NOT NULL AND v4 IS NULL THEN 'fips' WHEN t5 IS NOT NULL AND v5 IS NULL THEN 'cases' WHEN t6 IS NOT NULL AND v6 IS NULL THEN 'deaths' WHEN t7 IS NOT NULL AND v7 IS NULL THEN 'confirmed_cases' WHEN t8 IS NOT NULL AND v8 IS NULL THEN 'confirmed_deaths' WHEN t9 IS NOT NULL AND v9 IS NULL THEN 'probable_cases' WHEN t10 IS NOT NULL AND v10 IS NULL THEN 'probable_deaths' END END AS field
FROM (
    SELECT *,
           NOT count_ok
           OR (t1 IS NOT NULL AND v1 IS NULL)
           OR (t4 IS NOT NULL AND v4 IS NULL)
           OR (t5 IS NOT NULL AND v5 IS NULL)
           OR (t6 IS NOT NULL AND v6 IS NULL)
           OR (t7 IS NOT NULL AND v7 IS NULL)
           OR (t8 IS NOT NULL AND v8 IS NULL)
           OR (t9 IS NOT NULL AND v9 IS NULL)
           OR (t10 IS NOT NULL AND v10 IS NULL) AS bad
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t1 AS DATE)
                    WHEN regexp_full_match(t1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
                        regexp_extract(t1, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
                        lpad(regexp_extract(t1, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0') || '-' ||
                        lpad(regexp_extract(t1, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') AS DATE) END AS v1,
               CASE WHEN regexp_full_match(t4, '-?[0-9]+') THEN TRY_CAST(t4 AS INTEGER) END AS v4,
               CASE WHEN regexp_full_match(t5, '-?[0-9]+') THEN TRY_CAST(t5 AS INTEGER) END AS v5,
               CASE WHEN regexp_full_match(t6, '-?[0-9]+') THEN TRY_CAST(t6 AS INTEGER) END AS v6,
               CASE WHEN regexp_full_match(t7, '-?[0-9]+') THEN TRY_CAST(t7 AS INTEGER) END AS v7,
               CASE WHEN regexp_full_match(t8, '-?[0-9]+') THEN TRY_CAST(t8 AS INTEGER) END AS v8,
               CASE WHEN regexp_full_match(t9, '-?[0-9]+') THEN TRY_CAST(t9 AS INTEGER) END AS v9,
               CASE WHEN regexp_full_match(t10, '-?[0-9]+') THEN TRY_CAST(t10 AS INTEGER) END AS v10
        FROM (
            SELECT file_name, line_no, landed_at, body, len(t) = 10 AS count_ok, t[1] AS t1, t[2] AS t2, t[3] AS t3, t[4] AS t4, t[5] AS t5, t[6] AS t6, t[7] AS t7, t[8] AS t8, t[9] AS t9, t[10] AS t10
            FROM (
                SELECT file_name, line_no, landed_at, body,
                       list_transform(raw, lambda x: CASE
                           WHEN trim(x) LIKE '"%"' AND length(trim(x)) >= 2
                               THEN replace(substring(trim(x), 2, length(trim(x)) - 2), '""', '"')
                           WHEN trim(x) = '' OR trim(x) = 'NULL' THEN NULL
                           ELSE trim(x) END) AS t
                FROM (
                    SELECT file_name, line_no, landed_at, body,
                           CASE WHEN strpos(body, '"') > 0
                                THEN regexp_extract_all(',' || body, ',( *"(?:[^"]|"")*" *|[^,]*)', 1)
                                ELSE string_split(body, ',') END AS raw
                    FROM (SELECT file_name, line_no, landed_at, regexp_replace(line, '\r$', '') AS body
                          FROM county_feed WHERE line_no > 1)
                    WHERE body <> ''
                )
            )
        )
    )
)
