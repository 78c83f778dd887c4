-- Each county's state: the state written on its report with the latest date.
SELECT fips, arg_max_null(state, date) AS state FROM county_reports GROUP BY fips
