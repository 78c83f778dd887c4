SELECT fips, date, new_cases, baseline_median, mad,
       CASE WHEN mad <> 0 THEN (new_cases - baseline_median) / (1.4826 * mad) END AS score
FROM (
    SELECT fips, date, new_cases,
           count(new_cases) OVER w AS n,
           CAST(median(new_cases) OVER w AS DOUBLE) AS baseline_median,
           CAST(mad(new_cases) OVER w AS DOUBLE) AS mad
    FROM county_daily WHERE new_cases IS NOT NULL
    WINDOW w AS (PARTITION BY fips ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
) WHERE n >= 7
