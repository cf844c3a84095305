-- Rows of the indicator enrichment that received indicators and REER, per reporter.
WITH e AS (
@@indicator_enrichment@@
),
per_country AS (
  SELECT reporter, country_id, count(*) AS n_rows,
         count(*) FILTER (WHERE coalesce(gdp_constant_sa, final_consumption_constant_sa,
                                         gross_capital_formation_constant_sa, changes_inventories_constant_sa) IS NOT NULL) AS n_ind,
         count(REER) AS n_reer
  FROM e GROUP BY ALL
)
SELECT reporter, sum(n_rows)::BIGINT AS n_rows, sum(n_ind)::BIGINT AS n_with_indicators, sum(n_reer)::BIGINT AS n_with_reer,
       count(*) FILTER (WHERE n_ind = 0) AS n_countries_without
FROM per_country GROUP BY reporter
