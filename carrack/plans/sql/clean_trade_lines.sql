-- Clean customs lines (shared prefix of the trade queries): one per line_id,
-- partner trimmed and upper-cased, product code made even-length and cut to
-- HS4, flows mapped to Imports / Exports, unusable lines dropped.
WITH raw_lines AS (
  SELECT DISTINCT line_id, reporter, month_id, trade_flow_name, country_id, country_name, product_id, trade_value
  FROM trade_rows
),
mapped AS (
  SELECT line_id, reporter, month_id,
         CASE WHEN lower(trim(trade_flow_name)) IN ('import', 'imports') THEN 'Imports'
              WHEN lower(trim(trade_flow_name)) IN ('export', 'exports') THEN 'Exports' END AS trade_flow_name,
         upper(trim(country_id)) AS country_id,
         country_name,
         substr(CASE WHEN length(trim(product_id)) % 2 = 1 THEN '0' || trim(product_id) ELSE trim(product_id) END, 1, 4) AS product_id_hs4,
         trade_value
  FROM raw_lines
),
clean AS (
  SELECT * FROM mapped
  WHERE country_id IS NOT NULL AND product_id_hs4 IS NOT NULL AND trade_flow_name IS NOT NULL
),
rolled AS (
  SELECT reporter, month_id, trade_flow_name, country_id, product_id_hs4,
         coalesce(sum(trade_value), 0.0) AS trade_value,
         count(*) AS n_lines,
         min(country_name) AS country_name
  FROM clean
  GROUP BY ALL
)
