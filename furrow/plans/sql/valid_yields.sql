-- The export rows that have a state, a year and a yield.
-- uses: typed_export
SELECT line_no, loaded_at, year, state, corn_yield_bu_acre
FROM typed_export
WHERE year IS NOT NULL AND state IS NOT NULL AND corn_yield_bu_acre IS NOT NULL
