WITH parsed AS (
    SELECT *, CAST(try_strptime(value_date, '%m/%d/%Y') AS DATE) AS d FROM observations
)
SELECT DISTINCT indicator_id, indicator_name, reporting_agency, service, goal, direction,
       critical = 'Yes' AS critical, measurement_type, additive = 'Yes' AS additive, created_on,
       d AS value_date, fiscal_year,
       CASE WHEN isnan(value_ytd) THEN NULL ELSE value_ytd END AS value_ytd,
       CASE WHEN isnan(target) THEN NULL ELSE target END AS target
FROM parsed
WHERE d IS NOT NULL
  AND fiscal_year = year(d) + CASE WHEN month(d) > 6 THEN 1 ELSE 0 END
  AND critical IN ('Yes', 'No') AND additive IN ('Yes', 'No')
