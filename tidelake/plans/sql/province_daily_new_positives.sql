SELECT ProvinceCode AS province_code, day, RegionCode AS region_code, TotalPositiveCases AS total_positive,
       CASE WHEN TotalPositiveCases IS NULL THEN NULL
            ELSE CAST(TotalPositiveCases AS BIGINT) - COALESCE(last_value(TotalPositiveCases IGNORE NULLS) OVER w, 0) END AS new_positive
FROM province_reports
WINDOW w AS (PARTITION BY ProvinceCode ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
