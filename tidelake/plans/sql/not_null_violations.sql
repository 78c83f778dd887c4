-- Fields declared not nullable by the newest struct schemas: date (US datasets), SNo
-- (Italian datasets), City and Population (cities).
SELECT dataset, field, rows FROM (
    SELECT 'covid_us_counties' AS dataset, 'date' AS field, count(*) FILTER (WHERE date IS NULL) AS rows FROM county_rows WHERE Corrupted IS NULL
    UNION ALL SELECT 'covid_us_states', 'date', count(*) FILTER (WHERE date IS NULL) FROM state_rows WHERE Corrupted IS NULL
    UNION ALL SELECT 'covid_us', 'date', count(*) FILTER (WHERE date IS NULL) FROM national_rows WHERE Corrupted IS NULL
    UNION ALL SELECT 'covid19_italy_province', 'SNo', count(*) FILTER (WHERE SNo IS NULL) FROM province_rows WHERE Corrupted IS NULL
    UNION ALL SELECT 'covid19_italy_region', 'SNo', count(*) FILTER (WHERE SNo IS NULL) FROM region_rows WHERE Corrupted IS NULL
    UNION ALL SELECT 'cities', 'City', count(*) FILTER (WHERE City IS NULL) FROM city_rows WHERE NOT corrupt
    UNION ALL SELECT 'cities', 'Population', count(*) FILTER (WHERE Population IS NULL) FROM city_rows WHERE NOT corrupt
) WHERE rows > 0
