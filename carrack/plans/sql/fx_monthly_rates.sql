-- Month-end exchange rates keyed by the following month; per requested date
-- the usable response fetched last wins (ties to the larger request id).
WITH usable AS (
  SELECT * FROM fx_responses
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                                AND json_type(body, '$.rates') = 'OBJECT' END, false)
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY requested_date ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT CAST(strftime(requested_date + INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS month_id_join,
       e.key AS currency,
       TRY_CAST(e.value AS DOUBLE) AS rate,
       CAST(json_extract_string(w.body, '$.date') AS DATE) AS snapshot_date
FROM winners w, json_each(w.body, '$.rates') e
WHERE TRY_CAST(e.value AS DOUBLE) IS NOT NULL
