-- Partner ids of clean customs lines with several name spellings: one row per
-- spelling, its line count, the id's spelling count and smallest spelling.
@@clean_trade_lines@@,
per_name AS (
  SELECT reporter, country_id, country_name, count(*) AS n_lines
  FROM clean
  WHERE country_name IS NOT NULL
  GROUP BY ALL
)
SELECT reporter, country_id, country_name, n_lines,
       count(*) OVER (PARTITION BY reporter, country_id) AS n_variants,
       min(country_name) OVER (PARTITION BY reporter, country_id) AS reported_name
FROM per_name
QUALIFY n_variants > 1
