-- uses: judged_responses
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (reason = 'request_error') AS request_errors, count(*) FILTER (reason = 'bad_json') AS bad_json,
       count(*) FILTER (reason = 'missing_variable') AS missing_variable, count(*) FILTER (reason IS NULL) AS usable
FROM judged_responses
GROUP BY hour_start
