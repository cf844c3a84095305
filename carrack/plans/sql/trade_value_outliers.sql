-- Lines whose value lies far from the median of their reporter, flow and product, on a logarithmic scale.
@@clean_trade_lines@@,
centred AS (
  SELECT *, abs(ln(trade_value) - median(ln(trade_value)) OVER g) AS away, count(*) OVER g AS n
  FROM clean WHERE trade_value > 0
  WINDOW g AS (PARTITION BY reporter, trade_flow_name, product_id_hs4)
),
spread AS (
  SELECT *, median(away) OVER (PARTITION BY reporter, trade_flow_name, product_id_hs4) AS usual FROM centred
)
SELECT line_id, reporter, month_id, trade_flow_name, country_id, product_id_hs4, trade_value,
       away / (1.4826 * usual) AS score
FROM spread WHERE n >= 10 AND usual > 0 AND away / (1.4826 * usual) > 3.5
