-- with: _observations, _candidates, _scales, _scored, _counts
c AS (
    SELECT agency_code,
           CAST(count(*) FILTER (WHERE goal_verdict = 'Met_Goal') AS BIGINT) AS goal_met,
           CAST(count(*) FILTER (WHERE goal_verdict = 'Did_Not_Meet') AS BIGINT) AS goal_not_met,
           CAST(count(*) FILTER (WHERE goal_verdict IS NULL) AS BIGINT) AS goal_unknown,
           CAST(count(*) FILTER (WHERE trend_1y = 'Improving') AS BIGINT) AS improving_1y,
           CAST(count(*) FILTER (WHERE trend_1y = 'Not_Improving') AS BIGINT) AS not_improving_1y,
           CAST(count(*) FILTER (WHERE trend_1y IS NULL) AS BIGINT) AS unknown_1y,
           CAST(count(*) FILTER (WHERE trend_5y = 'Improving') AS BIGINT) AS improving_5y,
           CAST(count(*) FILTER (WHERE trend_5y = 'Not_Improving') AS BIGINT) AS not_improving_5y,
           CAST(count(*) FILTER (WHERE trend_5y IS NULL) AS BIGINT) AS unknown_5y
    FROM scored 
    GROUP BY agency_code
)
SELECT c.agency_code, a.agency_name, a.planned, a.actual, a.vacancy_rate,
       goal_met, goal_not_met, goal_unknown, goal_met + goal_not_met AS goal_total,
       improving_1y, not_improving_1y, unknown_1y, improving_1y + not_improving_1y + unknown_1y AS total_1y,
       improving_5y, not_improving_5y, unknown_5y, improving_5y + not_improving_5y + unknown_5y AS total_5y,
       goal_met / nullif(goal_met + goal_not_met, 0) AS success_rate,
       improving_1y / nullif(improving_1y + not_improving_1y + unknown_1y, 0) AS improvement_rate_1y,
       improving_5y / nullif(improving_5y + not_improving_5y + unknown_5y, 0) AS improvement_rate_5y
FROM c LEFT JOIN agency_staff a ON c.agency_code = a.agency_code
