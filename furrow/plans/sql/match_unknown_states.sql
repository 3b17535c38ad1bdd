-- uses: clean_yield
-- DuckDB's levenshtein counts bytes, so each pair is first respelled with one byte for every letter that it uses.
WITH unknown AS (
    SELECT DISTINCT state FROM clean_yield ANTI JOIN locations USING (state)
), pairs AS (
    SELECT u.state, l.state AS suggestion, list_distinct(string_split(u.state || l.state, '')) AS letters
    FROM unknown u JOIN locations l ON abs(length(u.state) - length(l.state)) <= 2
), distances AS (
    SELECT state, suggestion, levenshtein(
               array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(state, '')], ''),
               array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(suggestion, '')], '')
           )::INT AS distance
    FROM pairs
), closest AS (
    SELECT * FROM distances WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY state)
)
SELECT state, min(suggestion) AS suggestion, min(distance) AS distance, count(closest.distance) AS candidates
FROM unknown LEFT JOIN closest USING (state)
GROUP BY state
