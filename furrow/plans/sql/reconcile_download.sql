-- uses: ingest_weather, monthly_series
SELECT state, count(*) FILTER (d.t2m IS NOT NULL AND a.t2m IS NOT NULL) AS shared_months,
       count(*) FILTER (a.t2m IS NULL) AS download_only, count(*) FILTER (d.t2m IS NULL) AS archive_only,
       avg(abs(d.t2m - a.t2m)) AS mean_temp_gap, max(abs(d.t2m - a.t2m)) AS max_temp_gap,
       avg(abs(d.prectotcorr - a.prectotcorr)) AS mean_rate_gap, max(abs(d.prectotcorr - a.prectotcorr)) AS max_rate_gap
FROM (SELECT * FROM ingest_weather WHERE t2m <> -999 AND prectotcorr <> -999) d
FULL JOIN (SELECT * FROM monthly_series WHERE year BETWEEN 2000 AND 2025) a USING (state, year, month)
GROUP BY ALL
