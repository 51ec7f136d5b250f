-- with: _observations, _candidates, _scales, _scored, _agency_all
banded AS (
    SELECT CASE WHEN vacancy_rate < 0.1 THEN 'lt_10' WHEN vacancy_rate < 0.2 THEN '10_20'
                WHEN vacancy_rate < 0.3 THEN '20_30' ELSE 'ge_30' END AS band, *
    FROM agency_all WHERE agency_code IS NOT NULL AND vacancy_rate IS NOT NULL
)
SELECT band, count(*) AS agencies,
       CAST(sum(goal_met) AS BIGINT) AS goal_met, CAST(sum(goal_not_met) AS BIGINT) AS goal_not_met,
       CAST(sum(improving_1y) AS BIGINT) AS improving_1y, CAST(sum(total) AS BIGINT) AS total_1y,
       sum(goal_met) / nullif(sum(goal_met) + sum(goal_not_met), 0) AS success_rate,
       sum(improving_1y) / nullif(sum(total), 0) AS improvement_rate_1y
FROM banded GROUP BY band
