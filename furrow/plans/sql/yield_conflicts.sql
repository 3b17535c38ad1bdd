-- uses: valid_yields
SELECT state, year, count(*) AS valid_rows, count(DISTINCT corn_yield_bu_acre) AS distinct_yields,
       min(line_no) AS kept_line_no, arg_min(corn_yield_bu_acre, line_no) AS kept_yield,
       min(corn_yield_bu_acre) AS min_yield, max(corn_yield_bu_acre) AS max_yield
FROM valid_yields
GROUP BY state, year
HAVING distinct_yields > 1
