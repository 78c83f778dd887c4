-- One province report per ProvinceCode and calendar day: latest-landed file, then file name, then line.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(Date AS DATE) AS day,
           row_number() OVER (PARTITION BY ProvinceCode, CAST(Date AS DATE) ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM province_rows WHERE Corrupted IS NULL AND Date IS NOT NULL AND ProvinceCode IS NOT NULL
) WHERE rn = 1
