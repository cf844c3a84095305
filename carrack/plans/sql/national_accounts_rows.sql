-- Selected national-accounts rows with their standard name, repeated rows once.
WITH kept AS (
  SELECT DISTINCT ISO3 AS country_id, PERIOD AS month_id, INDICATOR, VALUE,
         CASE WHEN contains(INDICATOR, 'GDP') OR contains(INDICATOR, 'Gross domestic product') THEN 'gdp_constant_sa'
              WHEN contains(INDICATOR, 'Final consumption expenditure') THEN 'final_consumption_constant_sa'
              WHEN contains(INDICATOR, 'Gross capital formation') THEN 'gross_capital_formation_constant_sa'
              WHEN contains(INDICATOR, 'Changes in inventories') THEN 'changes_inventories_constant_sa'
              ELSE INDICATOR END AS name
  FROM macro_indicators
  WHERE PRICE_TYPE = 'Constant prices' AND S_ADJUSTMENT = 'Seasonally adjusted (SA)'
    AND INDICATOR IS NOT NULL AND VALUE IS NOT NULL
    AND (contains(lower(INDICATOR), 'gdp') OR contains(lower(INDICATOR), 'consumption expenditure')
         OR contains(lower(INDICATOR), 'capital formation') OR contains(lower(INDICATOR), 'inventories'))
)
