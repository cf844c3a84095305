-- Diversity-gate audit per reporter (min_products = 200).
@@clean_trade_lines@@,
gated AS (
  SELECT r.*, count(DISTINCT product_id_hs4) OVER (PARTITION BY reporter, month_id, country_id) AS nb_product
  FROM rolled r
)
SELECT reporter, count(*) AS rows_before, count(*) FILTER (WHERE nb_product > 200) AS rows_after,
       count(DISTINCT country_id) AS countries_before,
       count(DISTINCT country_id) FILTER (WHERE nb_product > 200) AS countries_after,
       min(nb_product) AS nb_product_min, max(nb_product) AS nb_product_max
FROM gated GROUP BY reporter
