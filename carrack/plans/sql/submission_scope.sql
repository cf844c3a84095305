-- Partners a submission must cover in 202412: top 20 per reporter and flow
-- among partners with at least 200 HS4 products, aggregates excluded.
@@clean_trade_lines@@,
month_rows AS (SELECT * FROM clean WHERE month_id = 202412),
diversity AS (SELECT reporter, country_id, count(DISTINCT product_id_hs4) AS nb_product FROM month_rows GROUP BY ALL),
totals AS (SELECT reporter, trade_flow_name, country_id, coalesce(sum(trade_value), 0.0) AS total_value FROM month_rows GROUP BY ALL),
ranked AS (
  SELECT t.*, d.nb_product,
         row_number() OVER (PARTITION BY t.reporter, t.trade_flow_name ORDER BY t.total_value DESC, t.country_id) AS rank
  FROM totals t JOIN diversity d USING (reporter, country_id)
  WHERE d.nb_product >= 200 AND t.country_id NOT IN ('W00', 'S19')
)
SELECT reporter, trade_flow_name, CAST(rank AS INTEGER) AS rank, country_id, total_value, nb_product
FROM ranked WHERE rank <= 20
