-- Current name per normalised HS4 code; the largest sheet_row wins even when null.
SELECT code AS product_id_hs4, arg_max(name, sheet_row) AS product_name_hs4
FROM (SELECT CASE WHEN length(trim(product_id_hs4)) < 4 THEN lpad(trim(product_id_hs4), 4, '0') ELSE trim(product_id_hs4) END AS code,
             trim(product_name_hs4) AS name, sheet_row
      FROM hs4_names WHERE length(trim(product_id_hs4)) > 0)
WHERE length(code) > 0
GROUP BY code
