-- Each accepted file's first valid record for every state and year.
-- uses: scan_yield_files
WITH stripped AS (
    SELECT file_id, record_no,
           regexp_replace(COLUMNS('^(year|state|digits)$'), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM (SELECT *, replace(value, ',', '') AS digits FROM scan_yield_files)
), numbers AS (
    SELECT * EXCLUDE (year, digits),
           TRY_CAST(regexp_extract(COLUMNS('^(year|digits)$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM stripped
), typed AS (
    SELECT file_id, record_no, upper(replace(state, 'ß', 'SS')) AS state, TRY_CAST(trunc(year) AS INT) AS year,
           digits AS corn_yield_bu_acre
    FROM numbers
)
SELECT state, year, corn_yield_bu_acre, file_id, received_at
FROM typed JOIN yield_files USING (file_id)
WHERE state <> '' AND year IS NOT NULL AND isfinite(corn_yield_bu_acre)
QUALIFY row_number() OVER (PARTITION BY file_id, state, year ORDER BY record_no) = 1
