-- What reporters say they exported to each other beside what the other side says it imported.
@@clean_trade_lines@@,
exported AS (
  SELECT month_id, reporter AS exporter, country_id AS importer, product_id_hs4, trade_value AS exporter_value
  FROM rolled WHERE trade_flow_name = 'Exports' AND country_id <> reporter
    AND country_id IN (SELECT reporter FROM rolled)
),
imported AS (
  SELECT month_id, country_id AS exporter, reporter AS importer, product_id_hs4, trade_value AS importer_value
  FROM rolled WHERE trade_flow_name = 'Imports' AND country_id <> reporter
    AND country_id IN (SELECT reporter FROM rolled)
)
SELECT month_id, exporter, importer, product_id_hs4, exporter_value, importer_value,
       importer_value - exporter_value AS gap
FROM exported FULL JOIN imported USING (month_id, exporter, importer, product_id_hs4)
