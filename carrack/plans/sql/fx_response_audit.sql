-- Exchange-rate responses per requested date: retries, failures, snapshot used.
WITH flagged AS (
  SELECT *, (http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                                      AND json_type(body, '$.rates') = 'OBJECT' END, false)) AS usable,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.rates') END AS rates
  FROM fx_responses
),
winners AS (
  SELECT requested_date, request_id AS used_request_id, rates FROM (
    SELECT *, row_number() OVER (PARTITION BY requested_date ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM flagged WHERE usable) WHERE rn = 1
),
counts AS (
  SELECT requested_date, count(*) AS n_requests, count(*) FILTER (WHERE usable) AS n_usable FROM flagged GROUP BY ALL
)
SELECT c.requested_date, c.n_requests, c.n_usable, w.used_request_id,
       CASE WHEN w.used_request_id IS NOT NULL THEN
         CAST((SELECT count(*) FROM json_each(w.rates) e WHERE TRY_CAST(e.value AS DOUBLE) IS NOT NULL) AS INTEGER) END AS n_currencies,
       CASE WHEN c.n_usable = 0 THEN 'failed' WHEN c.n_requests > 1 THEN 'retried' ELSE 'ok' END AS status
FROM counts c LEFT JOIN winners w USING (requested_date)
