-- Month-end value of each catalogued commodity series in 2020-12-01..2025-10-31,
-- keyed by the next month, with null rows for months without a value.
WITH obs AS (
  SELECT DISTINCT series_code, obs_date, value, realtime_start FROM commodity_obs
  WHERE obs_date BETWEEN DATE '2020-12-01' AND DATE '2025-10-31'
    AND series_code IN (SELECT series_code FROM commodity_series)
),
latest AS (
  SELECT series_code, obs_date, arg_max(value, realtime_start) AS value_text FROM obs GROUP BY ALL
),
parsed AS (
  SELECT series_code, obs_date, CASE WHEN value_text = '.' THEN NULL ELSE TRY_CAST(value_text AS DOUBLE) END AS value,
         CAST(strftime(obs_date, '%Y%m') AS INTEGER) AS month_id_obs
  FROM latest
),
monthly AS (
  SELECT series_code, month_id_obs, arg_max(value, obs_date) FILTER (WHERE value IS NOT NULL) AS value
  FROM parsed GROUP BY ALL
),
span AS (
  SELECT series_code, CAST(strftime(m, '%Y%m') AS INTEGER) AS month_id_obs
  FROM (SELECT series_code, min(month_id_obs) AS lo, max(month_id_obs) AS hi FROM monthly GROUP BY ALL) s,
       LATERAL (SELECT unnest(generate_series(make_date(lo // 100, lo % 100, 1), make_date(hi // 100, hi % 100, 1), INTERVAL 1 MONTH)) AS m)
)
SELECT s.series_code, s.month_id_obs,
       CAST(strftime(make_date(s.month_id_obs // 100, s.month_id_obs % 100, 1) + INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS month_id_join,
       m.value
FROM span s LEFT JOIN monthly m USING (series_code, month_id_obs)
