-- HS4 value roll-up of clean customs lines, no gate, no names.
@@clean_trade_lines@@
SELECT reporter, month_id, trade_flow_name, country_id, product_id_hs4, trade_value, n_lines
FROM rolled
