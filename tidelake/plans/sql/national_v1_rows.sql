-- Tagged national rows under the first national schema (without deaths).
SELECT file_name, line_no, landed_at,
       CASE WHEN NOT bad THEN v1 END AS date,
       CASE WHEN NOT bad THEN v2 END AS cases,
       CASE WHEN NOT bad THEN v3 END AS confirmed_cases,
       CASE WHEN NOT bad THEN v4 END AS confirmed_deaths,
       CASE WHEN NOT bad THEN v5 END AS probable_cases,
       CASE WHEN NOT bad THEN v6 END AS probable_deaths,
       CASE WHEN bad THEN body END AS Corrupted,
       CASE WHEN NOT count_ok THEN 'field_count' WHEN bad THEN 'type' END AS reason,
       CASE WHEN count_ok AND bad THEN CASE WHEN t1 IS NOT NULL AND v1 IS NULL THEN 'date' WHEN t2 IS NOT NULL AND v2 IS NULL THEN 'cases' WHEN t3 IS NOT NULL AND v3 IS NULL THEN 'confirmed_cases' WHEN t4 IS NOT NULL AND v4 IS NULL THEN 'confirmed_deaths' WHEN t5 IS NOT NULL AND v5 IS NULL THEN 'probable_cases' WHEN t6 IS NOT NULL AND v6 IS NULL THEN 'probable_deaths' END END AS field
FROM (
    SELECT *,
           NOT count_ok
           OR (t1 IS NOT NULL AND v1 IS NULL)
           OR (t2 IS NOT NULL AND v2 IS NULL)
           OR (t3 IS NOT NULL AND v3 IS NULL)
           OR (t4 IS NOT NULL AND v4 IS NULL)
           OR (t5 IS NOT NULL AND v5 IS NULL)
           OR (t6 IS NOT NULL AND v6 IS NULL) AS bad
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t1 AS DATE)
                    WHEN regexp_full_match(t1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
                        regexp_extract(t1, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
                        lpad(regexp_extract(t1, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0') || '-' ||
                        lpad(regexp_extract(t1, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') AS DATE) END AS v1,
               CASE WHEN regexp_full_match(t2, '-?[0-9]+') THEN TRY_CAST(t2 AS INTEGER) END AS v2,
               CASE WHEN regexp_full_match(t3, '-?[0-9]+') THEN TRY_CAST(t3 AS INTEGER) END AS v3,
               CASE WHEN regexp_full_match(t4, '-?[0-9]+') THEN TRY_CAST(t4 AS INTEGER) END AS v4,
               CASE WHEN regexp_full_match(t5, '-?[0-9]+') THEN TRY_CAST(t5 AS INTEGER) END AS v5,
               CASE WHEN regexp_full_match(t6, '-?[0-9]+') THEN TRY_CAST(t6 AS INTEGER) END AS v6
        FROM (
            SELECT file_name, line_no, landed_at, body, len(t) = 6 AS count_ok, t[1] AS t1, t[2] AS t2, t[3] AS t3, t[4] AS t4, t[5] AS t5, t[6] AS t6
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
                          FROM national_feed WHERE line_no > 1)
                    WHERE body <> ''
                )
            )
        )
    )
)
