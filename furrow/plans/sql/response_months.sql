-- The 312 months of every usable response.
-- uses: judged_responses, month_spine
WITH objects AS MATERIALIZED (
    SELECT state, response_id,
           json_transform(body -> '$.properties.parameter.T2M', '"MAP(VARCHAR, VARCHAR)"') AS temps,
           json_transform(body -> '$.properties.parameter.PRECTOTCORR', '"MAP(VARCHAR, VARCHAR)"') AS rates
    FROM judged_responses
    WHERE reason IS NULL
), numbers AS (
    SELECT state, response_id, year, month,
           TRY_CAST(regexp_extract(COLUMNS(['t2m', 'prectotcorr']),
                    '^[\pZ\t-\r\x{85}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x{85}]*$', 1) AS DOUBLE)
    FROM (SELECT *, temps[period] AS t2m, rates[period] AS prectotcorr FROM objects, month_spine)
)
SELECT state, response_id, year, month, CASE WHEN isfinite(t2m) THEN t2m END AS t2m,
       CASE WHEN isfinite(prectotcorr) THEN prectotcorr END AS prectotcorr
FROM numbers
