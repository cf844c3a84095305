-- Top twenty partners per reporter by total value over the whole extract.
@@clean_trade_lines@@,
totals AS (SELECT reporter, country_id, coalesce(sum(trade_value), 0.0) AS total_value FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reporter ORDER BY total_value DESC, country_id ASC) AS rank FROM totals)
SELECT reporter, CAST(rank AS INTEGER) AS rank, country_id, total_value FROM ranked WHERE rank <= 20
