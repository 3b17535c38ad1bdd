-- uses: file_records
WITH headers AS (
    SELECT f.file_id, file_name, coalesce(fields, []) AS found
    FROM yield_files f LEFT JOIN file_records r ON f.file_id = r.file_id AND record_no = 0
), checked AS (
    SELECT *, [name FOR name IN ['Year', 'State', 'Value'] IF NOT list_contains(found, name)] AS missing FROM headers
)
SELECT file_id, file_name, len(missing) = 0 AS accepted,
       coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       coalesce(array_to_string(found, '|'), '') AS found_columns
FROM checked
