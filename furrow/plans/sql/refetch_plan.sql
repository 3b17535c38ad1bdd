-- uses: keys_covered, month_spine, monthly_series, ingest_weather
SELECT state, min(year) AS first_year, max(year) AS last_year, count(*) AS missing_months
FROM (SELECT * FROM keys_covered, month_spine)
ANTI JOIN monthly_series USING (state, year, month)
ANTI JOIN (SELECT * FROM ingest_weather WHERE t2m <> -999 AND prectotcorr <> -999) USING (state, year, month)
GROUP BY state
