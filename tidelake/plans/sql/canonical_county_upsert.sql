SELECT date, state, fips, country, cases, deaths, confirmed_cases, confirmed_deaths, probable_cases, probable_deaths,
       file_name, line_no
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fips, CASE WHEN fips IS NULL THEN state END, date
        ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM county_rows WHERE Corrupted IS NULL AND date IS NOT NULL
) WHERE rn = 1
