WITH rows_ AS (
    SELECT DISTINCT indicator_id, CAST(strptime(value_date, '%m/%d/%Y') AS DATE) AS value_date, fiscal_year,
           CASE WHEN isnan(value_ytd) THEN NULL ELSE value_ytd END AS value_ytd,
           CASE WHEN isnan(target) THEN NULL ELSE target END AS target,
           created_on
    FROM observations
)
SELECT indicator_id, value_date, fiscal_year, value_ytd, target, created_on
FROM rows_
QUALIFY created_on = max(created_on) OVER (PARTITION BY indicator_id, value_date)
