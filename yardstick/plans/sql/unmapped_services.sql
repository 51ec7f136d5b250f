-- with: _observations
snap AS (
    SELECT * FROM obs
    WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL AND direction <> 'None' AND service <> ''
),
usable AS (
    SELECT DISTINCT reporting_agency, service FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
),
listed AS (SELECT DISTINCT reporting_agency, service FROM crosswalk)
SELECT s.reporting_agency, s.service,
       CASE WHEN l.service IS NOT NULL THEN 'na_code' ELSE 'missing' END AS reason,
       count(DISTINCT s.indicator_id) AS indicators,
       count(DISTINCT s.indicator_id) FILTER (WHERE s.critical) AS critical
FROM snap s
LEFT JOIN usable u ON s.reporting_agency = u.reporting_agency AND s.service = u.service
LEFT JOIN listed l ON s.reporting_agency = l.reporting_agency AND s.service = l.service
WHERE u.service IS NULL
GROUP BY s.reporting_agency, s.service, reason
