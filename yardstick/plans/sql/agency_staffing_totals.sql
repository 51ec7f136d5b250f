WITH combined AS (SELECT DISTINCT agency_code, unit_code FROM unit_members),
plain AS (
    SELECT DISTINCT s.agency_code, s.unit_code, s.planned, s.actual FROM unit_staffing s
    WHERE NOT EXISTS (SELECT 1 FROM combined c WHERE c.agency_code = s.agency_code AND c.unit_code = s.unit_code)
),
sums AS (SELECT agency_code, sum(planned) AS up, sum(actual) AS ua FROM plain GROUP BY agency_code),
rep AS (
    SELECT agency_code, TRY_CAST(replace(planned, ',', '') AS BIGINT) AS ap,
           TRY_CAST(replace(actual, ',', '') AS BIGINT) AS aa
    FROM agency_staffing
),
ids AS (SELECT agency_code FROM unit_staffing UNION SELECT agency_code FROM agency_staffing)
SELECT i.agency_code, CAST(s.up AS BIGINT) AS unit_planned, CAST(s.ua AS BIGINT) AS unit_actual,
       (s.up - s.ua) / nullif(s.up, 0) AS vacancy_rate, r.ap AS agency_planned, r.aa AS agency_actual,
       s.up = r.ap AS plan_matches
FROM ids i LEFT JOIN sums s ON i.agency_code = s.agency_code LEFT JOIN rep r ON i.agency_code = r.agency_code
