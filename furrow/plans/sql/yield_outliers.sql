-- uses: clean_yield
WITH medians AS (
    SELECT state, median(corn_yield_bu_acre) AS median_yield FROM clean_yield GROUP BY state HAVING count(*) >= 5
), spreads AS (
    SELECT state, median_yield, median(abs(corn_yield_bu_acre - median_yield)) AS mad
    FROM clean_yield JOIN medians USING (state)
    GROUP BY state, median_yield
)
SELECT state, year, corn_yield_bu_acre, median_yield, mad,
       CASE WHEN corn_yield_bu_acre < median_yield THEN 'low' ELSE 'high' END AS direction
FROM clean_yield JOIN spreads USING (state)
WHERE abs(corn_yield_bu_acre - median_yield) > 5 * mad + 1e-6
