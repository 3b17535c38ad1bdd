-- uses: wanted_responses
SELECT state, lat, lon, CASE WHEN r.error IS NULL THEN body END AS body,
       CASE WHEN response_id IS NULL THEN 'no_response' ELSE r.error END AS error
FROM wanted_responses r
