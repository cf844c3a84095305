-- Total value, partners and products per reporter, month and flow.
@@clean_trade_lines@@
SELECT reporter, month_id, trade_flow_name, coalesce(sum(trade_value), 0.0) AS total_value,
       count(DISTINCT country_id) AS n_partners, count(DISTINCT product_id_hs4) AS n_products
FROM clean GROUP BY ALL
