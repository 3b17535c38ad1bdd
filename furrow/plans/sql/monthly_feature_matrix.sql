-- uses: clean_yield, monthly_series
WITH summers AS (
    SELECT state, year, map(list(month), list(t2m)) AS temps, map(list(month), list(monthly_rain_mm)) AS rains
    FROM monthly_series
    GROUP BY state, year
), winters AS (
    SELECT state, s.year + (month >= 10)::BIGINT AS year, sum(monthly_rain_mm) AS off_season_rain
    FROM monthly_series s
    WHERE month NOT BETWEEN 4 AND 9
    GROUP BY ALL
    HAVING count(*) = 6
)
SELECT state, year, corn_yield_bu_acre,
       temps[4] AS temp_4, temps[5] AS temp_5, temps[6] AS temp_6,
       temps[7] AS temp_7, temps[8] AS temp_8, temps[9] AS temp_9,
       rains[4] AS rain_4, rains[5] AS rain_5, rains[6] AS rain_6,
       rains[7] AS rain_7, rains[8] AS rain_8, rains[9] AS rain_9, off_season_rain
FROM clean_yield LEFT JOIN summers USING (state, year) LEFT JOIN winters USING (state, year)
