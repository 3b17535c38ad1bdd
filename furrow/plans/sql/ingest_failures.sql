-- uses: wanted_responses
SELECT state, coalesce(r.reason, 'no_response') AS reason, response_id, error
FROM wanted_responses r
WHERE response_id IS NULL OR r.reason IS NOT NULL
