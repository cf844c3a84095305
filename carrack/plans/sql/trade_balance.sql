-- Exports minus imports per reporter, month and partner.
@@clean_trade_lines@@
SELECT reporter, month_id, country_id,
       coalesce(sum(trade_value) FILTER (WHERE trade_flow_name = 'Exports'), 0.0) AS exports,
       coalesce(sum(trade_value) FILTER (WHERE trade_flow_name = 'Imports'), 0.0) AS imports,
       coalesce(sum(trade_value) FILTER (WHERE trade_flow_name = 'Exports'), 0.0)
         - coalesce(sum(trade_value) FILTER (WHERE trade_flow_name = 'Imports'), 0.0) AS balance
FROM clean GROUP BY ALL
