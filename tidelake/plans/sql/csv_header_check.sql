WITH files AS (
    SELECT 'covid_us_counties' AS dataset, file_name, line FROM county_feed WHERE line_no = 1
    UNION ALL SELECT 'covid_us_states', file_name, line FROM state_feed WHERE line_no = 1
    UNION ALL SELECT 'covid_us', file_name, line FROM national_feed WHERE line_no = 1
    UNION ALL SELECT 'covid19_italy_province', file_name, line FROM province_feed WHERE line_no = 1
    UNION ALL SELECT 'covid19_italy_region', file_name, line FROM region_feed WHERE line_no = 1
)
SELECT f.dataset, f.file_name, h.header, array_to_string(s.names, ',') AS expected,
       list_transform(string_split(h.header, ','), lambda x: lower(trim(x))) = list_transform(s.names, lambda x: lower(x)) AS matches
FROM files f
CROSS JOIN LATERAL (SELECT regexp_replace(regexp_replace(f.line, '\r$', ''), '^\x{FEFF}', '') AS header) h
JOIN struct_schemas s ON s.dataset = f.dataset
