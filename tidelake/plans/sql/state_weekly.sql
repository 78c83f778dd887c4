SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(new_cases) AS BIGINT) AS weekly_new_cases
FROM state_daily WHERE new_cases IS NOT NULL GROUP BY ALL
