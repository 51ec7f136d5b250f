-- with: _observations
crit AS (
    SELECT indicator_id,
           arg_max(critical, CASE WHEN value_date = DATE '2022-10-01' THEN DATE '9999-12-31' ELSE value_date END) AS critical
    FROM obs GROUP BY indicator_id
),
s2 AS (SELECT DISTINCT indicator_id FROM obs WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL),
s3 AS (
    SELECT DISTINCT indicator_id, reporting_agency, service FROM obs
    WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL AND direction <> 'None' AND service <> ''
),
xw AS (
    SELECT DISTINCT reporting_agency, service, agency_code FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
),
s4 AS (SELECT DISTINCT s3.indicator_id FROM s3 JOIN xw ON s3.reporting_agency = xw.reporting_agency AND s3.service = xw.service),
s5 AS (
    SELECT DISTINCT s3.indicator_id FROM s3 JOIN xw ON s3.reporting_agency = xw.reporting_agency AND s3.service = xw.service
    WHERE xw.agency_code IN (SELECT agency_code FROM agency_staffing)
),
passes AS (
    SELECT c.indicator_id, coalesce(c.critical, FALSE) AS is_critical,
           s2.indicator_id IS NOT NULL AS p2,
           s2.indicator_id IS NOT NULL AND s3.indicator_id IS NOT NULL AS p3,
           s2.indicator_id IS NOT NULL AND s3.indicator_id IS NOT NULL AND s4.indicator_id IS NOT NULL AS p4,
           s2.indicator_id IS NOT NULL AND s3.indicator_id IS NOT NULL AND s4.indicator_id IS NOT NULL
               AND s5.indicator_id IS NOT NULL AS p5
    FROM crit c
    LEFT JOIN s2 ON c.indicator_id = s2.indicator_id
    LEFT JOIN (SELECT DISTINCT indicator_id FROM s3) s3 ON c.indicator_id = s3.indicator_id
    LEFT JOIN s4 ON c.indicator_id = s4.indicator_id
    LEFT JOIN s5 ON c.indicator_id = s5.indicator_id
)
SELECT 1 AS step, 'all indicators' AS test, count(*) AS indicators, count(*) FILTER (WHERE is_critical) AS critical FROM passes
UNION ALL SELECT 2, 'value on the as-of date', count(*) FILTER (WHERE p2), count(*) FILTER (WHERE p2 AND is_critical) FROM passes
UNION ALL SELECT 3, 'desired direction and service', count(*) FILTER (WHERE p3), count(*) FILTER (WHERE p3 AND is_critical) FROM passes
UNION ALL SELECT 4, 'maps to a budget unit', count(*) FILTER (WHERE p4), count(*) FILTER (WHERE p4 AND is_critical) FROM passes
UNION ALL SELECT 5, 'maps to a staffed agency', count(*) FILTER (WHERE p5), count(*) FILTER (WHERE p5 AND is_critical) FROM passes
