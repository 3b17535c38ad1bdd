-- Every archive row with typed cells, which are null where unreadable.
WITH stripped AS (
    SELECT loaded_at,
           regexp_replace(COLUMNS(* EXCLUDE loaded_at), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM weather_monthly
), numbers AS (
    SELECT loaded_at, state,
           TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (loaded_at, state)),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM stripped
), typed AS (
    SELECT loaded_at, nullif(upper(replace(state, 'ß', 'SS')), '') AS state,
           TRY_CAST(trunc(year) AS INT) AS year, TRY_CAST(trunc(month) AS INT) AS month,
           CASE WHEN isfinite(t2m) THEN t2m END AS t2m,
           CASE WHEN isfinite(prectotcorr) THEN prectotcorr END AS prectotcorr
    FROM numbers
)
-- The calendar repeats every 400 years.
SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN day(last_day(make_date(2000 + year % 400, month, 1)))::INT END
          AS days_in_month
FROM typed
