SELECT RegionCode AS region_code, day, NewPositiveCases AS new_positive, CurrentPositiveCases AS current_positive,
       TotalHospitalizedPatients AS hospitalized, IntensiveCarePatients AS icu,
       CASE WHEN Deaths IS NULL THEN NULL
            ELSE CAST(Deaths AS BIGINT) - COALESCE(last_value(Deaths IGNORE NULLS) OVER w, 0) END AS new_deaths,
       CASE WHEN Recovered IS NULL THEN NULL
            ELSE CAST(Recovered AS BIGINT) - COALESCE(last_value(Recovered IGNORE NULLS) OVER w, 0) END AS new_recovered,
       CASE WHEN TestsPerformed IS NULL THEN NULL
            ELSE CAST(TestsPerformed AS BIGINT) - COALESCE(last_value(TestsPerformed IGNORE NULLS) OVER w, 0) END AS new_tests
FROM region_reports
WINDOW w AS (PARTITION BY RegionCode ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
