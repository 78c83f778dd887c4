SELECT fips, date, measure, previous, value, CAST(previous AS BIGINT) - value AS drop
FROM (
    SELECT fips, date, measure, value,
           last_value(value IGNORE NULLS) OVER (PARTITION BY fips, measure ORDER BY date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM (
        SELECT fips, date, 'cases' AS measure, cases AS value FROM county_reports WHERE cases IS NOT NULL
        UNION ALL
        SELECT fips, date, 'deaths', deaths FROM county_reports WHERE deaths IS NOT NULL
    )
) WHERE previous IS NOT NULL AND value < previous
