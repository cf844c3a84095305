-- Constant-price, seasonally adjusted national accounts, standard names, one
-- row per country and month (a contested cell keeps its smallest value).
@@national_accounts_rows@@
SELECT country_id, month_id,
       min(VALUE) FILTER (WHERE name = 'gdp_constant_sa') AS gdp_constant_sa,
       min(VALUE) FILTER (WHERE name = 'final_consumption_constant_sa') AS final_consumption_constant_sa,
       min(VALUE) FILTER (WHERE name = 'gross_capital_formation_constant_sa') AS gross_capital_formation_constant_sa,
       min(VALUE) FILTER (WHERE name = 'changes_inventories_constant_sa') AS changes_inventories_constant_sa
FROM kept GROUP BY ALL
