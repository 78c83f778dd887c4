SELECT fips, min(date) AS first_report_date,
       min(date) FILTER (WHERE cases > 0) AS first_case_date,
       min(date) FILTER (WHERE deaths > 0) AS first_death_date
FROM county_reports GROUP BY fips
