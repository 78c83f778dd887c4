SELECT fips, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(count(*) AS INTEGER) AS reports, arg_max_null(cases, date) AS last_cases
FROM county_daily GROUP BY ALL
