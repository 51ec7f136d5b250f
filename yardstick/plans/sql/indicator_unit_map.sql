-- with: _observations
snap AS (
    SELECT DISTINCT indicator_id, reporting_agency, service FROM obs
    WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL AND direction <> 'None' AND service <> ''
),
xwalk AS (
    SELECT DISTINCT reporting_agency, service, agency_code, unit_code, unit_name
    FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
)
SELECT s.indicator_id, x.agency_code, x.unit_code, x.unit_name
FROM snap s LEFT JOIN xwalk x ON s.reporting_agency = x.reporting_agency AND s.service = x.service
