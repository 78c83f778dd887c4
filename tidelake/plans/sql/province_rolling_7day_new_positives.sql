SELECT province_code, day,
       CASE WHEN count(new_positive) OVER w > 0 THEN CAST(sum(new_positive) OVER w AS BIGINT) END AS new_positive_7d,
       CAST(count(new_positive) OVER w AS INTEGER) AS days_present,
       CASE WHEN count(new_positive) OVER w > 0 THEN sum(new_positive) OVER w / count(new_positive) OVER w END AS avg_7d
FROM province_daily
WINDOW w AS (PARTITION BY province_code ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
