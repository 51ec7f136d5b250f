-- with: _observations, _candidates, _scales, _scored, _agency_all
rates AS (
    SELECT 'all' AS scope, vacancy_rate,
           goal_met / nullif(goal_met + goal_not_met, 0) AS success_rate,
           improving_1y / total AS improvement_rate_1y, improving_5y / total AS improvement_rate_5y
    FROM agency_all WHERE agency_code IS NOT NULL
    UNION ALL
    SELECT 'critical', vacancy_rate,
           goal_met / nullif(goal_met + goal_not_met, 0),
           improving_1y / total, improving_5y / total
    FROM agency_critical WHERE agency_code IS NOT NULL
),
long AS (
    SELECT scope, vacancy_rate AS x, measure, y
    FROM rates UNPIVOT (y FOR measure IN (success_rate, improvement_rate_1y, improvement_rate_5y))
    WHERE vacancy_rate IS NOT NULL AND y IS NOT NULL
),
stats AS (
    SELECT scope, measure, count(*) AS agencies, corr(y, x) AS c, regr_slope(y, x) AS s,
           var_pop(x) AS vx, var_pop(y) AS vy
    FROM long GROUP BY scope, measure
)
SELECT scope, measure, agencies,
       CASE WHEN agencies >= 3 AND vx > 0 AND vy > 0 THEN c END AS correlation,
       CASE WHEN agencies >= 3 AND vx > 0 AND vy > 0 THEN s END AS slope
FROM stats
