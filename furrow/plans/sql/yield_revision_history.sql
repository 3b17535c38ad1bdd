-- uses: delivered_yields
WITH marked AS (
    SELECT *, corn_yield_bu_acre IS DISTINCT FROM lag(corn_yield_bu_acre) OVER arrival AS is_start
    FROM delivered_yields
    WINDOW arrival AS (PARTITION BY state, year ORDER BY received_at, file_id)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY state, year ORDER BY received_at, file_id)::BIGINT AS version_no
    FROM marked
)
SELECT state, year, version_no, min(corn_yield_bu_acre) AS corn_yield_bu_acre,
       min(file_id) FILTER (is_start) AS file_id, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY state, year ORDER BY version_no) AS valid_to, count(*) AS deliveries
FROM numbered
GROUP BY state, year, version_no
