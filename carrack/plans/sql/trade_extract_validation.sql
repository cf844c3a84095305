-- First failing rule of every distinct customs line.
WITH lines AS (SELECT DISTINCT line_id, country_id, product_id, trade_flow_name, trade_value FROM trade_rows),
checked AS (
  SELECT line_id,
         CASE WHEN country_id IS NULL OR NOT regexp_full_match(upper(trim(country_id)), '[A-Z0-9]{3}') THEN 'no_partner'
              WHEN product_id IS NULL OR NOT regexp_full_match(trim(product_id), '[0-9]{4,8}') THEN 'bad_product'
              WHEN trade_flow_name IS NULL OR lower(trim(trade_flow_name)) NOT IN ('import', 'imports', 'export', 'exports') THEN 'bad_flow'
              WHEN trade_value IS NULL THEN 'no_value' END AS reason
  FROM lines
)
SELECT line_id, reason IS NULL AS accepted, reason FROM checked
