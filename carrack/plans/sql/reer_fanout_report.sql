-- Country-months with more than one REER row.
WITH reer AS (
@@reer_prepare@@
)
SELECT country_id, month_id, count(*) AS n_indicators, list_sort(list(indicator)) AS indicators
FROM reer GROUP BY ALL HAVING count(*) > 1
