-- Indicator cells fed by several source names or several values.
@@national_accounts_rows@@
SELECT country_id, month_id, name, count(DISTINCT INDICATOR) AS n_names, count(DISTINCT VALUE) AS n_values,
       min(VALUE) AS min_value, max(VALUE) AS max_value
FROM kept GROUP BY ALL
HAVING count(DISTINCT INDICATOR) > 1 OR count(DISTINCT VALUE) > 1
