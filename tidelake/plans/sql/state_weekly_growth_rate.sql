SELECT w.state, w.week_start, w.weekly_new_cases, p.weekly_new_cases AS previous_week_new_cases,
       CASE WHEN p.weekly_new_cases > 0 THEN w.weekly_new_cases / p.weekly_new_cases - 1 END AS growth_rate
FROM state_weekly w
LEFT JOIN state_weekly p ON p.state = w.state AND p.week_start = w.week_start - 7
