SELECT COALESCE(n.date, s.date) AS date, n.cases AS national_cases, s.states_cases,
       CAST(n.cases AS BIGINT) - s.states_cases AS cases_difference,
       n.deaths AS national_deaths, s.states_deaths,
       CAST(n.deaths AS BIGINT) - s.states_deaths AS deaths_difference,
       COALESCE(s.states, 0) AS states
FROM national_reports n
FULL OUTER JOIN (
    SELECT date, CAST(sum(cases) AS BIGINT) AS states_cases, CAST(sum(deaths) AS BIGINT) AS states_deaths, count(*) AS states
    FROM state_reports GROUP BY date
) s ON n.date = s.date
