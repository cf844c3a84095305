-- The gated HS4 table with its year partition column (min_products = 200).
SELECT reporter, CAST(month_id // 100 AS INTEGER) AS year, * EXCLUDE (reporter)
FROM (@@hs4_rollup@@)
