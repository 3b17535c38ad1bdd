-- uses: ingest_weather, monthly_series
SELECT state, year, month, coalesce(d.t2m, a.t2m) AS t2m, coalesce(d.prectotcorr, a.prectotcorr) AS prectotcorr,
       CASE WHEN d.t2m IS NULL THEN 'archive' WHEN a.t2m IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM (SELECT * FROM ingest_weather WHERE t2m <> -999 AND prectotcorr <> -999) d
FULL JOIN monthly_series a USING (state, year, month)
