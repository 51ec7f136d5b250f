-- with: _observations
r AS (
    SELECT indicator_id, fiscal_year,
           max(CASE WHEN month(value_date) = 10 THEN value_ytd END) AS october,
           max(CASE WHEN month(value_date) = 6 THEN value_ytd END) AS june
    FROM obs
    WHERE additive AND measurement_type IN ('Number', 'Currency', 'TimeSpan') AND month(value_date) IN (10, 6)
    GROUP BY indicator_id, fiscal_year
)
SELECT indicator_id, avg(october / nullif(june, 0)) AS scale, count(october / nullif(june, 0)) AS years
FROM r GROUP BY indicator_id
