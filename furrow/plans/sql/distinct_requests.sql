-- Each what-if request once, with its state normalized and NaN as null.
SELECT DISTINCT scenario_id, requested_at,
       nullif(upper(replace(regexp_replace(state, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), 'ß', 'SS')), '')
       AS state,
       year, CASE WHEN NOT isnan(avg_temp_growing) THEN avg_temp_growing END AS avg_temp_growing,
       CASE WHEN NOT isnan(total_rain_growing) THEN total_rain_growing END AS total_rain_growing
FROM scenarios
