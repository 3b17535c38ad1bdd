-- uses: panel_rate_sum
WITH shape AS (
    SELECT count(*) AS row_count, 5 AS column_count, count(DISTINCT state) AS state_count,
           min(year) AS min_year, max(year) AS max_year, 0::BIGINT AS null_count, count(*) AS value_count
    FROM panel_rate_sum
), described AS (
    SELECT column_name, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max_value
    FROM panel_rate_sum UNPIVOT (value FOR column_name IN (corn_yield_bu_acre, avg_temp_growing, total_rain_growing))
    GROUP BY column_name
)
SELECT *
FROM (
    SELECT unnest(['year', 'state', 'corn_yield_bu_acre', 'avg_temp_growing', 'total_rain_growing']) AS column_name, *
    FROM shape
) LEFT JOIN described USING (column_name)
