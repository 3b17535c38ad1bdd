-- The locations that have yields, each with its last response if there is one.
-- uses: clean_yield, judged_responses
SELECT *
FROM locations LEFT JOIN judged_responses USING (state)
WHERE state IN (SELECT state FROM clean_yield)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY response_id DESC) = 1
