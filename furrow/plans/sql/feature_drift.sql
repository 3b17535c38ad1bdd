-- uses: build_panel
WITH cells AS (
    SELECT column_name, round(value, 7) AS value, year < 2020 AS is_train
    FROM build_panel UNPIVOT (value FOR column_name IN (corn_yield_bu_acre, avg_temp_growing, total_rain_growing))
    WHERE year BETWEEN 2000 AND 2025
), compared AS (
    SELECT *,
           abs(count(*) FILTER (is_train) OVER up_to / nullif(count(*) FILTER (is_train) OVER whole, 0)
               - count(*) FILTER (NOT is_train) OVER up_to / nullif(count(*) FILTER (NOT is_train) OVER whole, 0))
           AS gap,
           value NOT BETWEEN min(value) FILTER (is_train) OVER whole AND max(value) FILTER (is_train) OVER whole
           AS is_outside
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows,
       avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS test_mean,
       max(gap) AS ks_distance, CASE WHEN max(gap) IS NOT NULL THEN count(*) FILTER (is_outside) END AS outside_rows
FROM (SELECT unnest(['corn_yield_bu_acre', 'avg_temp_growing', 'total_rain_growing']) AS column_name)
LEFT JOIN compared USING (column_name)
GROUP BY column_name
