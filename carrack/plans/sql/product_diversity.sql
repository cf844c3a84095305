-- Distinct HS4 codes per reporter, month and partner, both flows and each flow.
@@clean_trade_lines@@
SELECT reporter, month_id, country_id,
       count(DISTINCT product_id_hs4) AS nb_product,
       count(DISTINCT CASE WHEN trade_flow_name = 'Imports' THEN product_id_hs4 END) AS nb_imports,
       count(DISTINCT CASE WHEN trade_flow_name = 'Exports' THEN product_id_hs4 END) AS nb_exports
FROM clean GROUP BY ALL
