-- Every located province against every other (a small dimension), three nearest kept.
WITH located AS (
    SELECT code, lat, lon FROM (
        SELECT ProvinceCode AS code, arg_max_null(Latitude, day) AS lat, arg_max_null(Longitude, day) AS lon
        FROM province_reports GROUP BY ProvinceCode
    ) WHERE lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
    SELECT a.code, b.code AS neighbour,
           2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS d
    FROM located a JOIN located b ON a.code <> b.code
)
SELECT code AS province_code, CAST(rank AS INTEGER) AS rank, neighbour AS neighbour_code, d AS distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY d, neighbour) AS rank FROM pairs)
WHERE rank <= 3
