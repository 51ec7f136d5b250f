-- with: _observations, _candidates, _scales, _scored, _counts
c AS (
    SELECT agency_code,
           CAST(count(*) FILTER (WHERE goal_verdict = 'Met_Goal') AS BIGINT) AS goal_met,
           CAST(count(*) FILTER (WHERE goal_verdict = 'Did_Not_Meet') AS BIGINT) AS goal_not_met,
           CAST(count(*) FILTER (WHERE goal_verdict IS NULL) AS BIGINT) AS goal_unknown
    FROM scored WHERE critical
    GROUP BY agency_code
)
SELECT c.agency_code, a.agency_name, a.vacancy_rate, goal_met, goal_not_met, goal_unknown,
       goal_met + goal_not_met AS goal_total,
       goal_met / nullif(goal_met + goal_not_met, 0) AS success_rate
FROM c LEFT JOIN agency_staff a ON c.agency_code = a.agency_code
