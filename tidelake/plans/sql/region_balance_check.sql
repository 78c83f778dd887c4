SELECT region_code, day, rule, reported, expected FROM (
    SELECT RegionCode AS region_code, day, 'hospital' AS rule, CAST(TotalHospitalizedPatients AS BIGINT) AS reported,
           CAST(HospitalizedPatients AS BIGINT) + IntensiveCarePatients AS expected
    FROM region_reports
    UNION ALL
    SELECT RegionCode, day, 'current', CAST(CurrentPositiveCases AS BIGINT),
           CAST(TotalHospitalizedPatients AS BIGINT) + HomeContainment
    FROM region_reports
    UNION ALL
    SELECT RegionCode, day, 'total', CAST(TotalPositiveCases AS BIGINT),
           CAST(CurrentPositiveCases AS BIGINT) + Recovered + Deaths
    FROM region_reports
) WHERE reported IS NOT NULL AND expected IS NOT NULL AND reported <> expected
