-- uses: judged_responses, wanted_responses, response_months
WITH before_stop AS (
    SELECT * FROM judged_responses
    WHERE fetched_at < TIMESTAMP '2026-11-05'
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY response_id DESC) = 1
), outcomes AS (
    SELECT w.state,
           CASE WHEN b.response_id IS NOT NULL THEN 'first_run'
                WHEN w.response_id IS NOT NULL AND w.reason IS NULL THEN 'restart'
                ELSE 'failed' END AS outcome,
           coalesce(b.response_id, CASE WHEN w.reason IS NULL THEN w.response_id END) AS response_id
    FROM wanted_responses w LEFT JOIN before_stop b ON w.state = b.state AND b.reason IS NULL
)
SELECT o.state, outcome, o.response_id, count(month) AS month_rows, avg(t2m) AS mean_t2m
FROM outcomes o LEFT JOIN response_months m ON o.response_id = m.response_id
GROUP BY ALL
