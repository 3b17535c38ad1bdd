-- uses: file_records
WITH picked AS (
    SELECT r.file_id, r.record_no,
           [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null', 'NULL') THEN field END
            FOR field IN [r.fields[list_position(h.fields, name)] FOR name IN ['Year', 'State', 'Value']]] AS cells
    FROM file_records r JOIN file_records h ON r.file_id = h.file_id AND h.record_no = 0
    WHERE r.record_no > 0 AND list_has_all(h.fields, ['Year', 'State', 'Value'])
)
SELECT file_id, record_no, cells[1] AS year, cells[2] AS state, cells[3] AS value FROM picked
