agency_all AS (
    SELECT s.agency_code, a.vacancy_rate,
           count(*) FILTER (WHERE goal_verdict = 'Met_Goal') AS goal_met,
           count(*) FILTER (WHERE goal_verdict = 'Did_Not_Meet') AS goal_not_met,
           count(*) FILTER (WHERE trend_1y = 'Improving') AS improving_1y,
           count(*) FILTER (WHERE trend_5y = 'Improving') AS improving_5y,
           count(*) AS total
    FROM scored s LEFT JOIN agency_staffing a ON s.agency_code = a.agency_code
    GROUP BY s.agency_code, a.vacancy_rate
),
agency_critical AS (
    SELECT s.agency_code, a.vacancy_rate,
           count(*) FILTER (WHERE goal_verdict = 'Met_Goal') AS goal_met,
           count(*) FILTER (WHERE goal_verdict = 'Did_Not_Meet') AS goal_not_met,
           count(*) FILTER (WHERE trend_1y = 'Improving') AS improving_1y,
           count(*) FILTER (WHERE trend_5y = 'Improving') AS improving_5y,
           count(*) AS total
    FROM scored s LEFT JOIN agency_staffing a ON s.agency_code = a.agency_code
    WHERE s.critical
    GROUP BY s.agency_code, a.vacancy_rate
)
