-- Provinces linked within 25 km, grouped transitively; a component is named by its smallest code.
WITH RECURSIVE located AS (
    SELECT code, lat, lon FROM (
        SELECT ProvinceCode AS code, arg_max_null(Latitude, day) AS lat, arg_max_null(Longitude, day) AS lon
        FROM province_reports GROUP BY ProvinceCode
    ) WHERE lat IS NOT NULL AND lon IS NOT NULL
),
links AS (
    SELECT a.code AS a, b.code AS b FROM located a JOIN located b ON a.code <> b.code
    WHERE 2 * 6371.0088 * asin(sqrt(least(1.0,
              pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 25.0
),
reach(code, member) AS (
    SELECT code, code FROM located
    UNION
    SELECT r.code, l.b FROM reach r JOIN links l ON l.a = r.member
),
comp AS (SELECT code, min(member) AS component FROM reach GROUP BY code)
SELECT code AS province_code, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
