SELECT fips, date, cases, deaths,
       CASE WHEN cases IS NULL THEN NULL
            ELSE CAST(cases AS BIGINT) - COALESCE(last_value(cases IGNORE NULLS) OVER w, 0) END AS new_cases,
       CASE WHEN deaths IS NULL THEN NULL
            ELSE CAST(deaths AS BIGINT) - COALESCE(last_value(deaths IGNORE NULLS) OVER w, 0) END AS new_deaths
FROM county_reports
WINDOW w AS (PARTITION BY fips ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
