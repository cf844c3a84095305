-- Commodity series aligned on join months, one column per catalogue code.
WITH monthly AS (
@@commodity_monthly_prices@@
)
SELECT month_id_join,
       max(value) FILTER (WHERE series_code = 'DCOILWTICO') AS DCOILWTICO,
       max(value) FILTER (WHERE series_code = 'DCOILBRENTEU') AS DCOILBRENTEU,
       max(value) FILTER (WHERE series_code = 'DHHNGSP') AS DHHNGSP,
       max(value) FILTER (WHERE series_code = 'PCOPPUSDM') AS PCOPPUSDM,
       max(value) FILTER (WHERE series_code = 'PALUMUSDM') AS PALUMUSDM,
       max(value) FILTER (WHERE series_code = 'PNICKUSDM') AS PNICKUSDM,
       max(value) FILTER (WHERE series_code = 'PZINCUSDM') AS PZINCUSDM,
       max(value) FILTER (WHERE series_code = 'PTINUSDM') AS PTINUSDM,
       max(value) FILTER (WHERE series_code = 'PLEADUSDM') AS PLEADUSDM,
       max(value) FILTER (WHERE series_code = 'PIORECRUSDM') AS PIORECRUSDM,
       max(value) FILTER (WHERE series_code = 'PWHEAMTUSDM') AS PWHEAMTUSDM,
       max(value) FILTER (WHERE series_code = 'PMAIZMTUSDM') AS PMAIZMTUSDM,
       max(value) FILTER (WHERE series_code = 'PSOYBUSDM') AS PSOYBUSDM,
       max(value) FILTER (WHERE series_code = 'PRICENPQUSDM') AS PRICENPQUSDM,
       max(value) FILTER (WHERE series_code = 'PCOFFOTMUSDM') AS PCOFFOTMUSDM,
       max(value) FILTER (WHERE series_code = 'PCOCOUSDM') AS PCOCOUSDM,
       max(value) FILTER (WHERE series_code = 'PSUGAISAUSDM') AS PSUGAISAUSDM,
       max(value) FILTER (WHERE series_code = 'PCOTTINDUSDM') AS PCOTTINDUSDM
FROM monthly GROUP BY month_id_join
