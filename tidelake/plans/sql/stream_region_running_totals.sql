SELECT RegionCode AS region_code, count(*) AS days, CAST(sum(NewPositiveCases) AS BIGINT) AS new_positive_total,
       max(day) AS last_day, arg_max_null(TotalPositiveCases, day) AS last_total_positive
FROM region_reports GROUP BY RegionCode
