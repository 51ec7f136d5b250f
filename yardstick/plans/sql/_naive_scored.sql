naive_ratios AS (
    SELECT indicator_id, fiscal_year,
           max(CASE WHEN month(value_date) = 10 THEN value_ytd END) AS october,
           max(CASE WHEN month(value_date) = 6 THEN value_ytd END) AS june
    FROM obs
    WHERE additive AND measurement_type IN ('Number', 'Currency', 'TimeSpan') AND month(value_date) IN (10, 6)
    GROUP BY indicator_id, fiscal_year
),
naive_scales AS (
    SELECT indicator_id, avg(october / nullif(june, 0)) AS scale FROM naive_ratios GROUP BY indicator_id
),
naive_judged AS (
    SELECT s.indicator_id,
           CASE WHEN n.scale IS NULL THEN s.value_ytd WHEN n.scale = 0 THEN NULL ELSE s.value_ytd / n.scale END AS projected,
           h.avg_5y
    FROM (SELECT * FROM obs WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL
          AND direction <> 'None' AND service <> '') s
    LEFT JOIN naive_scales n ON s.indicator_id = n.indicator_id
    LEFT JOIN (SELECT indicator_id, avg(value_ytd) AS avg_5y FROM obs
               WHERE month(value_date) = 6 AND day(value_date) = 1 AND fiscal_year BETWEEN 2018 AND 2022
               GROUP BY indicator_id) h ON s.indicator_id = h.indicator_id
),
naive_outliers AS (
    SELECT indicator_id FROM naive_judged
    WHERE projected / nullif(avg_5y, 0) < 0.75 OR projected / nullif(avg_5y, 0) > 1.5
),
proposals AS (
    SELECT indicator_id, 'flag' AS kind, TRUE AS additive, CAST(NULL AS DOUBLE) AS scale
    FROM naive_outliers
    WHERE indicator_id IN (SELECT indicator_id FROM shapes WHERE saw_tooth)
      AND indicator_id NOT IN (SELECT indicator_id FROM flag_overrides)
    UNION ALL
    SELECT indicator_id, 'scale', CAST(NULL AS BOOLEAN), CAST(0.333 AS DOUBLE)
    FROM naive_outliers
    WHERE indicator_id IN (SELECT indicator_id FROM annual_only)
      AND indicator_id NOT IN (SELECT indicator_id FROM scale_overrides)
)
