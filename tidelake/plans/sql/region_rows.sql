-- Tagged region rows: every data line of region_feed typed by position (times read as UTC), with the corrupt line text and the reason.
SELECT file_name, line_no, landed_at,
       CASE WHEN NOT bad THEN v1 END AS SNo,
       CASE WHEN NOT bad THEN v2 END AS Date,
       CASE WHEN NOT bad THEN t3 END AS Country,
       CASE WHEN NOT bad THEN v4 END AS RegionCode,
       CASE WHEN NOT bad THEN t5 END AS RegionName,
       CASE WHEN NOT bad THEN v6 END AS Latitude,
       CASE WHEN NOT bad THEN v7 END AS Longitude,
       CASE WHEN NOT bad THEN v8 END AS HospitalizedPatients,
       CASE WHEN NOT bad THEN v9 END AS IntensiveCarePatients,
       CASE WHEN NOT bad THEN v10 END AS TotalHospitalizedPatients,
       CASE WHEN NOT bad THEN v11 END AS HomeContainment,
       CASE WHEN NOT bad THEN v12 END AS CurrentPositiveCases,
       CASE WHEN NOT bad THEN v13 END AS NewPositiveCases,
       CASE WHEN NOT bad THEN v14 END AS Recovered,
       CASE WHEN NOT bad THEN v15 END AS Deaths,
       CASE WHEN NOT bad THEN v16 END AS TotalPositiveCases,
       CASE WHEN NOT bad THEN v17 END AS TestsPerformed,
       CASE WHEN bad THEN body END AS Corrupted,
       CASE WHEN NOT count_ok THEN 'field_count' WHEN bad THEN 'type' END AS reason,
       CASE WHEN count_ok AND bad THEN CASE WHEN t1 IS NOT NULL AND v1 IS NULL THEN 'SNo' WHEN t2 IS NOT NULL AND v2 IS NULL THEN 'Date' WHEN t4 IS NOT NULL AND v4 IS NULL THEN 'RegionCode' WHEN t6 IS NOT NULL AND v6 IS NULL THEN 'Latitude' WHEN t7 IS NOT NULL AND v7 IS NULL THEN 'Longitude' WHEN t8 IS NOT NULL AND v8 IS NULL THEN 'HospitalizedPatients' WHEN t9 IS NOT NULL AND v9 IS NULL THEN 'IntensiveCarePatients' WHEN t10 IS NOT NULL AND v10 IS NULL THEN 'TotalHospitalizedPatients' WHEN t11 IS NOT NULL AND v11 IS NULL THEN 'HomeContainment' WHEN t12 IS NOT NULL AND v12 IS NULL THEN 'CurrentPositiveCases' WHEN t13 IS NOT NULL AND v13 IS NULL THEN 'NewPositiveCases' WHEN t14 IS NOT NULL AND v14 IS NULL THEN 'Recovered' WHEN t15 IS NOT NULL AND v15 IS NULL THEN 'Deaths' WHEN t16 IS NOT NULL AND v16 IS NULL THEN 'TotalPositiveCases' WHEN t17 IS NOT NULL AND v17 IS NULL THEN 'TestsPerformed' END END AS field
FROM (
    SELECT *,
           NOT count_ok
           OR (t1 IS NOT NULL AND v1 IS NULL)
           OR (t2 IS NOT NULL AND v2 IS NULL)
           OR (t4 IS NOT NULL AND v4 IS NULL)
           OR (t6 IS NOT NULL AND v6 IS NULL)
           OR (t7 IS NOT NULL AND v7 IS NULL)
           OR (t8 IS NOT NULL AND v8 IS NULL)
           OR (t9 IS NOT NULL AND v9 IS NULL)
           OR (t10 IS NOT NULL AND v10 IS NULL)
           OR (t11 IS NOT NULL AND v11 IS NULL)
           OR (t12 IS NOT NULL AND v12 IS NULL)
           OR (t13 IS NOT NULL AND v13 IS NULL)
           OR (t14 IS NOT NULL AND v14 IS NULL)
           OR (t15 IS NOT NULL AND v15 IS NULL)
           OR (t16 IS NOT NULL AND v16 IS NULL)
           OR (t17 IS NOT NULL AND v17 IS NULL) AS bad
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(t1, '-?[0-9]+') THEN TRY_CAST(t1 AS INTEGER) END AS v1,
               CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN TRY_CAST(replace(t2, 'T', ' ') AS TIMESTAMP)
                    WHEN regexp_full_match(t2, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                         AND TRY_CAST(regexp_extract(t2, ' ([0-9]+):', 1) AS INTEGER) BETWEEN 1 AND 12
                    THEN TRY_CAST(
                        regexp_extract(t2, '^[0-9]+/[0-9]+/([0-9]+)', 1) || '-' ||
                        lpad(regexp_extract(t2, '^([0-9]+)/', 1), 2, '0') || '-' ||
                        lpad(regexp_extract(t2, '^[0-9]+/([0-9]+)/', 1), 2, '0') || ' ' ||
                        lpad(CAST(TRY_CAST(regexp_extract(t2, ' ([0-9]+):', 1) AS INTEGER) % 12
                             + CASE WHEN t2 LIKE '%PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0') || ':' ||
                        regexp_extract(t2, ':([0-9]{2}):', 1) || ':' || regexp_extract(t2, ':([0-9]{2}) ', 1) AS TIMESTAMP) END AS v2,
               CASE WHEN regexp_full_match(t4, '-?[0-9]+') THEN TRY_CAST(t4 AS INTEGER) END AS v4,
               CASE WHEN regexp_full_match(t6, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t6 AS DOUBLE) END AS v6,
               CASE WHEN regexp_full_match(t7, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t7 AS DOUBLE) END AS v7,
               CASE WHEN regexp_full_match(t8, '-?[0-9]+') THEN TRY_CAST(t8 AS INTEGER) END AS v8,
               CASE WHEN regexp_full_match(t9, '-?[0-9]+') THEN TRY_CAST(t9 AS INTEGER) END AS v9,
               CASE WHEN regexp_full_match(t10, '-?[0-9]+') THEN TRY_CAST(t10 AS INTEGER) END AS v10,
               CASE WHEN regexp_full_match(t11, '-?[0-9]+') THEN TRY_CAST(t11 AS INTEGER) END AS v11,
               CASE WHEN regexp_full_match(t12, '-?[0-9]+') THEN TRY_CAST(t12 AS INTEGER) END AS v12,
               CASE WHEN regexp_full_match(t13, '-?[0-9]+') THEN TRY_CAST(t13 AS INTEGER) END AS v13,
               CASE WHEN regexp_full_match(t14, '-?[0-9]+') THEN TRY_CAST(t14 AS INTEGER) END AS v14,
               CASE WHEN regexp_full_match(t15, '-?[0-9]+') THEN TRY_CAST(t15 AS INTEGER) END AS v15,
               CASE WHEN regexp_full_match(t16, '-?[0-9]+') THEN TRY_CAST(t16 AS INTEGER) END AS v16,
               CASE WHEN regexp_full_match(t17, '-?[0-9]+') THEN TRY_CAST(t17 AS INTEGER) END AS v17
        FROM (
            SELECT file_name, line_no, landed_at, body, len(t) = 17 AS count_ok, t[1] AS t1, t[2] AS t2, t[3] AS t3, t[4] AS t4, t[5] AS t5, t[6] AS t6, t[7] AS t7, t[8] AS t8, t[9] AS t9, t[10] AS t10, t[11] AS t11, t[12] AS t12, t[13] AS t13, t[14] AS t14, t[15] AS t15, t[16] AS t16, t[17] AS t17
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
                          FROM region_feed WHERE line_no > 1)
                    WHERE body <> ''
                )
            )
        )
    )
)
