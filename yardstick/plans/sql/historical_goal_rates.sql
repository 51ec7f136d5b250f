-- with: _observations
junes AS (
    SELECT DISTINCT indicator_id, reporting_agency, service, fiscal_year,
           CASE WHEN direction = 'Up' AND value_ytd >= target THEN 'Met_Goal'
                WHEN direction = 'Down' AND value_ytd <= target THEN 'Met_Goal'
                WHEN direction = 'Up' AND value_ytd < target THEN 'Did_Not_Meet'
                WHEN direction = 'Down' AND value_ytd > target THEN 'Did_Not_Meet' END AS verdict
    FROM obs
    WHERE month(value_date) = 6 AND day(value_date) = 1 AND fiscal_year BETWEEN 2017 AND 2022
      AND direction <> 'None' AND service <> ''
),
xwalk AS (
    SELECT DISTINCT reporting_agency, service, agency_code, unit_code FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
)
SELECT x.agency_code, j.fiscal_year,
       count(*) FILTER (WHERE verdict = 'Met_Goal') AS goal_met,
       count(*) FILTER (WHERE verdict = 'Did_Not_Meet') AS goal_not_met,
       count(*) FILTER (WHERE verdict IS NULL) AS goal_unknown,
       count(*) FILTER (WHERE verdict = 'Met_Goal') / nullif(count(*) FILTER (WHERE verdict IS NOT NULL), 0) AS success_rate
FROM junes j LEFT JOIN xwalk x ON j.reporting_agency = x.reporting_agency AND j.service = x.service
GROUP BY x.agency_code, j.fiscal_year
