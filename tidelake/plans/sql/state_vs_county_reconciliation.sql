SELECT COALESCE(s.state, c.state) AS state, COALESCE(s.date, c.date) AS date,
       s.cases AS state_cases, c.county_cases, CAST(s.cases AS BIGINT) - c.county_cases AS cases_difference,
       s.deaths AS state_deaths, c.county_deaths, CAST(s.deaths AS BIGINT) - c.county_deaths AS deaths_difference
FROM state_reports s
FULL OUTER JOIN state_rollup c ON s.state = c.state AND s.date = c.date
