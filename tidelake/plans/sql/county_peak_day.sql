SELECT fips, min(date) FILTER (WHERE new_cases = peak) AS peak_date, any_value(peak) AS peak_new_cases
FROM (SELECT *, max(new_cases) OVER (PARTITION BY fips) AS peak FROM county_daily WHERE new_cases IS NOT NULL)
GROUP BY fips
