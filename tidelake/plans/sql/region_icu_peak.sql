SELECT RegionCode AS region_code, CAST(max(peak) AS INTEGER) AS peak_icu,
       min(day) FILTER (WHERE IntensiveCarePatients = peak) AS peak_day,
       count(*) FILTER (WHERE CAST(IntensiveCarePatients AS BIGINT) * 2 >= peak) AS days_above_half
FROM (SELECT *, max(IntensiveCarePatients) OVER (PARTITION BY RegionCode) AS peak
      FROM region_reports WHERE IntensiveCarePatients IS NOT NULL)
GROUP BY RegionCode
