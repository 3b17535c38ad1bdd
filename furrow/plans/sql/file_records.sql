-- Every record of every delivered file as a list of unquoted fields. The header is record 0.
WITH records AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT file_id,
               [regexp_replace(line, '\r$', '')
                FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+')
                IF line <> chr(13)] AS records
        FROM yield_files
    )
)
SELECT file_id, record_no,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM records
