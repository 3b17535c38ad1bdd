-- uses: wanted_responses, response_months
SELECT state, year, month, t2m, prectotcorr
FROM response_months
WHERE response_id IN (SELECT response_id FROM wanted_responses)
