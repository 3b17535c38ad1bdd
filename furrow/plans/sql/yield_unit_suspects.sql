-- uses: clean_yield
SELECT *, max_yield < overall_median / 4 AS suspect
FROM (
    SELECT state, count(*) AS year_count, median(corn_yield_bu_acre) AS median_yield,
           max(corn_yield_bu_acre) AS max_yield,
           (SELECT median(corn_yield_bu_acre) FROM clean_yield) AS overall_median
    FROM clean_yield
    GROUP BY state
)
