WITH m AS (SELECT DISTINCT agency_code, unit_code, member_unit_code FROM unit_members),
s AS (SELECT DISTINCT agency_code, unit_code, planned, actual FROM unit_staffing),
r AS (
    SELECT m.agency_code, m.unit_code, count(*) AS members,
           count(*) FILTER (WHERE s.unit_code IS NULL) AS missing_members,
           sum(s.planned) AS planned, sum(s.actual) AS actual
    FROM m LEFT JOIN s ON m.agency_code = s.agency_code AND m.member_unit_code = s.unit_code
    GROUP BY m.agency_code, m.unit_code
)
SELECT r.agency_code, r.unit_code, r.members, r.missing_members,
       CAST(r.planned AS BIGINT) AS planned, CAST(r.actual AS BIGINT) AS actual,
       (r.planned - r.actual) / nullif(r.planned, 0) AS vacancy_rate,
       c.planned AS stored_planned, c.actual AS stored_actual
FROM r LEFT JOIN s c ON r.agency_code = c.agency_code AND r.unit_code = c.unit_code
