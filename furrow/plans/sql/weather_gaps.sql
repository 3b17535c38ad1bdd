-- uses: monthly_series, month_spine
WITH missing AS (
    SELECT state, period, serial - row_number() OVER (PARTITION BY state ORDER BY serial) AS run
    FROM (SELECT * FROM (SELECT DISTINCT state FROM monthly_series), month_spine)
    ANTI JOIN monthly_series USING (state, year, month)
)
SELECT state, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS gap_months
FROM missing
GROUP BY state, run
