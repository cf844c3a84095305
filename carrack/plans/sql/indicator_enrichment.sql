-- Gated HS4 rows with same-month indicators and REER (one row per REER indicator).
WITH hs4 AS (
@@hs4_rollup@@
),
ind AS (
@@indicators_prepare@@
),
reer AS (
@@reer_prepare@@
)
SELECT h.*, i.gdp_constant_sa, i.final_consumption_constant_sa, i.gross_capital_formation_constant_sa,
       i.changes_inventories_constant_sa, r.REER, r.indicator AS reer_indicator
FROM hs4 h
LEFT JOIN ind i ON i.country_id = upper(h.country_id) AND i.month_id = h.month_id
LEFT JOIN reer r ON r.country_id = upper(h.country_id) AND r.month_id = h.month_id
