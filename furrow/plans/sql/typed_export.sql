-- Every export row beside its typed cells, which are null where unreadable.
WITH stripped AS (
    SELECT line_no, loaded_at, year AS raw_year, state AS raw_state, value AS raw_value,
           regexp_replace(COLUMNS('^(year|state|digits)$'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM (SELECT *, replace(value, ',', '') AS digits FROM yield_raw)
), numbers AS (
    SELECT * EXCLUDE (year, digits),
           TRY_CAST(regexp_extract(COLUMNS('^(year|digits)$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM stripped
)
SELECT line_no, loaded_at, raw_year, raw_state, raw_value,
       TRY_CAST(trunc(year) AS INT) AS year,
       nullif(upper(replace(state, 'ß', 'SS')), '') AS state,
       CASE WHEN isfinite(digits) THEN digits END AS corn_yield_bu_acre
FROM numbers
