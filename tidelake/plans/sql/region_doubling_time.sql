SELECT r.RegionCode AS region_code, r.day, r.TotalPositiveCases AS total_positive,
       CAST(r.day - (SELECT max(e.day) FROM region_reports e
                     WHERE e.RegionCode = r.RegionCode AND e.day < r.day
                       AND CAST(e.TotalPositiveCases AS BIGINT) * 2 <= r.TotalPositiveCases) AS INTEGER) AS doubling_days
FROM region_reports r WHERE r.TotalPositiveCases > 0
