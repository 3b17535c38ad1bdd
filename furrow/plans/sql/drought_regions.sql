-- uses: season_anomalies, nearest_locations
WITH RECURSIVE dry AS MATERIALIZED (
    SELECT state, year FROM season_anomalies WHERE rain_z < -1
), links AS MATERIALIZED (
    SELECT a.year, n.state, n.neighbor
    FROM (SELECT state, neighbor FROM nearest_locations UNION SELECT neighbor, state FROM nearest_locations) n
    JOIN dry a ON a.state = n.state
    JOIN dry b ON b.state = n.neighbor AND b.year = a.year
), reachable AS (
    SELECT state, year, state AS member FROM dry
    UNION
    SELECT r.state, r.year, l.neighbor FROM reachable r JOIN links l ON r.member = l.state AND r.year = l.year
)
SELECT state, year, min(member) AS region_name, count(*) AS region_size FROM reachable GROUP BY state, year
