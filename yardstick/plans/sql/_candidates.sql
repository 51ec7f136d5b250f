flags AS (
    SELECT DISTINCT indicator_id, additive FROM flag_overrides
),
candidates AS (
    SELECT o.indicator_id, o.value_date, o.fiscal_year, o.measurement_type, o.value_ytd,
           f.indicator_id IS NOT NULL AS listed
    FROM obs o LEFT JOIN flags f ON o.indicator_id = f.indicator_id
    WHERE COALESCE(f.additive, o.additive)
      AND month(o.value_date) IN (10, 6)
      AND (o.measurement_type IN ('Number', 'Currency', 'TimeSpan') OR f.indicator_id IS NOT NULL)
),
ratios AS (
    SELECT indicator_id, fiscal_year,
           max(CASE WHEN month(value_date) = 10 THEN value_ytd END) AS october,
           max(CASE WHEN month(value_date) = 6 THEN value_ytd END) AS june
    FROM candidates
    GROUP BY indicator_id, fiscal_year
)
