SELECT week_start, state, weekly_new_cases,
       CAST(rank() OVER (PARTITION BY week_start ORDER BY weekly_new_cases DESC) AS INTEGER) AS rank
FROM state_weekly
