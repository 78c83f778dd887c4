SELECT state, week_start, CAST(rank AS INTEGER) AS rank, fips, new_cases FROM (
    SELECT s.state, w.week_start, w.fips, w.new_cases,
           row_number() OVER (PARTITION BY s.state, w.week_start ORDER BY w.new_cases DESC, w.fips) AS rank
    FROM county_weekly w JOIN county_state s USING (fips)
    WHERE w.new_cases IS NOT NULL
) WHERE rank <= 5
