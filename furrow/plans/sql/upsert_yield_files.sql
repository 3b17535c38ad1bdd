-- uses: clean_yield, delivered_yields
WITH newest AS (
    SELECT * FROM delivered_yields
    QUALIFY row_number() OVER (PARTITION BY state, year ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT state, year, coalesce(n.corn_yield_bu_acre, c.corn_yield_bu_acre) AS corn_yield_bu_acre,
       file_id AS source_file_id, c.corn_yield_bu_acre AS export_yield
FROM clean_yield c FULL JOIN newest n USING (state, year)
