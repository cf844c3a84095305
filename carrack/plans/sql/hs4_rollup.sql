-- Gated HS4 table with product names (min_products = 200).
@@clean_trade_lines@@,
diversity AS (
  SELECT reporter, month_id, country_id, count(DISTINCT product_id_hs4) AS nb_product
  FROM rolled GROUP BY ALL
),
names AS (
  SELECT code AS product_id_hs4, arg_max(name, sheet_row) AS product_name_hs4
  FROM (SELECT CASE WHEN length(trim(product_id_hs4)) < 4 THEN lpad(trim(product_id_hs4), 4, '0') ELSE trim(product_id_hs4) END AS code,
               trim(product_name_hs4) AS name, sheet_row
        FROM hs4_names)
  WHERE length(code) > 0
  GROUP BY code
)
SELECT r.reporter, r.month_id, r.trade_flow_name, r.country_id, r.country_name, r.product_id_hs4,
       r.trade_value, d.nb_product, n.product_name_hs4
FROM rolled r
JOIN diversity d USING (reporter, month_id, country_id)
LEFT JOIN names n USING (product_id_hs4)
WHERE d.nb_product > 200
