-- uses: monthly_series, month_spine
WITH normals AS (
    SELECT state, month, avg(t2m) AS normal_temp, avg(prectotcorr) AS normal_rate
    FROM monthly_series
    WHERE year BETWEEN 2000 AND 2019
    GROUP BY state, month
)
SELECT state, year, month, coalesce(s.t2m, normal_temp) AS t2m, coalesce(s.prectotcorr, normal_rate) AS prectotcorr,
       CASE WHEN s.t2m IS NOT NULL THEN 'observed' WHEN normal_temp IS NOT NULL THEN 'normal' ELSE 'missing' END
       AS origin
FROM (SELECT * FROM (SELECT DISTINCT state FROM monthly_series), month_spine)
LEFT JOIN monthly_series s USING (state, year, month)
LEFT JOIN normals USING (state, month)
