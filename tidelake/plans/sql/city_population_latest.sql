SELECT city, max(date) AS date_collected, max(population) FILTER (WHERE date = latest) AS population, count(*) AS samples
FROM (SELECT trim(City) AS city, DateCollected AS date, Population AS population,
             max(DateCollected) OVER (PARTITION BY trim(City)) AS latest
      FROM city_rows WHERE NOT corrupt AND City IS NOT NULL AND Population IS NOT NULL AND DateCollected IS NOT NULL)
GROUP BY city
