-- with: _observations, _candidates, _scales, _scored, _counts
unit_rows AS (
    SELECT 'all' AS scope, * FROM unit_counts
    UNION ALL
    SELECT 'critical', * FROM unit_counts WHERE critical
),
units AS (
    SELECT scope, agency_code, unit_code, reporting_agency,
           count(*) FILTER (WHERE goal_verdict = 'Met_Goal') AS goal_met,
           count(*) FILTER (WHERE goal_verdict = 'Did_Not_Meet') AS goal_not_met,
           count(*) FILTER (WHERE goal_verdict IS NULL) AS goal_unknown,
           count(*) FILTER (WHERE trend_1y = 'Improving') AS improving_1y,
           count(*) FILTER (WHERE trend_1y = 'Not_Improving') AS not_improving_1y,
           count(*) FILTER (WHERE trend_1y IS NULL) AS unknown_1y,
           count(*) FILTER (WHERE trend_5y = 'Improving') AS improving_5y,
           count(*) FILTER (WHERE trend_5y = 'Not_Improving') AS not_improving_5y,
           count(*) FILTER (WHERE trend_5y IS NULL) AS unknown_5y
    FROM unit_rows GROUP BY ALL
),
names AS (SELECT agency_code, unit_code, min(unit_name) AS unit_name FROM xwalk GROUP BY ALL),
agencies AS (
    SELECT scope, agency_code,
           sum(goal_met) AS goal_met, sum(goal_not_met) AS goal_not_met, sum(goal_unknown) AS goal_unknown,
           sum(improving_1y) AS improving_1y, sum(not_improving_1y) AS not_improving_1y, sum(unknown_1y) AS unknown_1y,
           sum(improving_5y) AS improving_5y, sum(not_improving_5y) AS not_improving_5y, sum(unknown_5y) AS unknown_5y
    FROM units GROUP BY ALL
),
stacked AS (
    SELECT 'unit' AS level, u.scope, u.agency_code || u.unit_code AS unit_key, u.unit_code, n.unit_name,
           u.reporting_agency, u.agency_code, CAST(NULL AS VARCHAR) AS agency_name,
           s.planned, s.actual, s.vacancy_rate,
           u.goal_met, u.goal_not_met, u.goal_unknown, u.improving_1y, u.not_improving_1y, u.unknown_1y,
           u.improving_5y, u.not_improving_5y, u.unknown_5y
    FROM units u
    LEFT JOIN names n ON u.agency_code = n.agency_code AND u.unit_code = n.unit_code
    LEFT JOIN unit_staff s ON u.agency_code = s.agency_code AND u.unit_code = s.unit_code
    UNION ALL
    SELECT 'agency', g.scope, NULL, NULL, NULL, NULL, g.agency_code, a.agency_name,
           a.planned, a.actual, a.vacancy_rate,
           g.goal_met, g.goal_not_met, g.goal_unknown, g.improving_1y, g.not_improving_1y, g.unknown_1y,
           g.improving_5y, g.not_improving_5y, g.unknown_5y
    FROM agencies g LEFT JOIN agency_staff a ON g.agency_code = a.agency_code
)
SELECT level, scope, unit_key, unit_code, unit_name, reporting_agency, agency_code, agency_name,
       planned, actual, vacancy_rate,
       CAST(goal_met AS BIGINT) AS goal_met, CAST(goal_not_met AS BIGINT) AS goal_not_met,
       CAST(goal_unknown AS BIGINT) AS goal_unknown, CAST(goal_met + goal_not_met AS BIGINT) AS goal_total,
       CAST(improving_1y AS BIGINT) AS improving_1y, CAST(not_improving_1y AS BIGINT) AS not_improving_1y,
       CAST(unknown_1y AS BIGINT) AS unknown_1y,
       CAST(improving_1y + not_improving_1y + unknown_1y AS BIGINT) AS total_1y,
       CAST(improving_5y AS BIGINT) AS improving_5y, CAST(not_improving_5y AS BIGINT) AS not_improving_5y,
       CAST(unknown_5y AS BIGINT) AS unknown_5y,
       CAST(improving_5y + not_improving_5y + unknown_5y AS BIGINT) AS total_5y,
       goal_met / nullif(goal_met + goal_not_met, 0) AS success_rate,
       improving_1y / nullif(improving_1y + not_improving_1y + unknown_1y, 0) AS improvement_rate_1y,
       improving_5y / nullif(improving_5y + not_improving_5y + unknown_5y, 0) AS improvement_rate_5y
FROM stacked
