-- Monthly REER rows per country and indicator from the wide sheet.
SELECT DISTINCT country_id, indicator, CAST(substr(period_str, 2) AS INTEGER) AS month_id, REER
FROM (UNPIVOT (SELECT * EXCLUDE (country, frequency) FROM reer_wide
               WHERE indicator IS NOT NULL AND contains(lower(indicator), 'reer'))
      ON COLUMNS('^m[0-9]{6}$') INTO NAME period_str VALUE REER)
WHERE REER IS NOT NULL
