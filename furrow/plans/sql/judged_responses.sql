-- Every response with the reason why it is unusable, or null.
SELECT *, CASE WHEN error IS NOT NULL THEN 'request_error'
               WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
               WHEN json_type(body, '$.properties.parameter.T2M') IS DISTINCT FROM 'OBJECT'
                 OR json_type(body, '$.properties.parameter.PRECTOTCORR') IS DISTINCT FROM 'OBJECT'
               THEN 'missing_variable' END AS reason
FROM weather_payloads
