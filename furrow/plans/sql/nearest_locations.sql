WITH points AS (
    SELECT state, radians(lat) AS north, radians(lon) AS east
    FROM locations
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), pairs AS (
    SELECT a.state, b.state AS neighbor,
           round(2 * 6371 * asin(sqrt(least(1, pow(sin((b.north - a.north) / 2), 2)
                 + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)))), 3) AS distance_km
    FROM points a JOIN points b ON a.state <> b.state
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY distance_km, neighbor)::INT AS rank_no,
       neighbor, distance_km
FROM pairs
QUALIFY rank_no <= 3
