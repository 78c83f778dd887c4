SELECT CASE WHEN grouping(s.state, month) = 0 THEN 'state_month' WHEN grouping(s.state, month) = 1 THEN 'state' ELSE 'all' END AS level,
       s.state, month, CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM county_daily) d
JOIN county_state s USING (fips)
GROUP BY ROLLUP (s.state, month)
