-- uses: typed_export, valid_yields
WITH kept AS (SELECT state, year, min(line_no) AS kept_line_no FROM valid_yields GROUP BY ALL)
SELECT e.line_no, raw_year AS year, raw_state AS state, raw_value AS value,
       CASE WHEN e.state IS NULL THEN 'missing_state'
            WHEN e.year IS NULL THEN 'bad_year'
            WHEN corn_yield_bu_acre IS NULL THEN 'bad_value'
            ELSE 'duplicate' END AS reason,
       CASE WHEN corn_yield_bu_acre IS NOT NULL THEN k.kept_line_no END AS kept_line_no
FROM typed_export e LEFT JOIN kept k ON e.state = k.state AND e.year = k.year
WHERE e.line_no IS DISTINCT FROM k.kept_line_no
