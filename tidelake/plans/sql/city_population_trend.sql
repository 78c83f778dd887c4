SELECT city, first_date, first_population, last_date, last_population,
       CAST(last_population AS BIGINT) - first_population AS change,
       CASE WHEN first_population <> 0 THEN (CAST(last_population AS BIGINT) - first_population) / first_population END AS change_ratio
FROM (
    SELECT city, min(date) AS first_date, max(population) FILTER (WHERE date = first) AS first_population,
           max(date) AS last_date, max(population) FILTER (WHERE date = latest) AS last_population
    FROM (SELECT trim(City) AS city, DateCollected AS date, Population AS population,
                 min(DateCollected) OVER (PARTITION BY trim(City)) AS first,
                 max(DateCollected) OVER (PARTITION BY trim(City)) AS latest
          FROM city_rows WHERE NOT corrupt AND City IS NOT NULL AND Population IS NOT NULL AND DateCollected IS NOT NULL)
    GROUP BY city
) WHERE first_date <> last_date
