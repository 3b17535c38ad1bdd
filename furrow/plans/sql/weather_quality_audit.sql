-- uses: typed_weather
WITH classed AS (
    SELECT coalesce(state, '') AS state, year, month,
           CASE WHEN w.state IS NULL OR year IS NULL OR month IS NULL OR t2m IS NULL OR prectotcorr IS NULL
                THEN 'incomplete'
                WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
                WHEN -999 IN (t2m, prectotcorr) THEN 'fill'
                ELSE 'usable' END AS class
    FROM typed_weather w
)
SELECT state, count(*) AS raw_rows, count(*) FILTER (class = 'incomplete') AS incomplete_rows,
       count(*) FILTER (class = 'bad_month') AS bad_month_rows, count(*) FILTER (class = 'fill') AS fill_rows,
       count(DISTINCT (year, month)) FILTER (class = 'usable') AS usable_months,
       count(*) FILTER (class = 'usable') - usable_months AS surplus_rows
FROM classed
GROUP BY state
