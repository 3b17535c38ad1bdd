-- uses: score_scenarios, distinct_requests
SELECT scenario_id, requested_at, s.state, s.year, in_range, prediction
FROM score_scenarios s JOIN distinct_requests USING (scenario_id)
