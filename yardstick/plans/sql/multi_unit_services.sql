WITH u AS (
    SELECT DISTINCT reporting_agency, service, agency_code, unit_code FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
)
SELECT reporting_agency, service, count(*) AS units, count(DISTINCT agency_code) > 1 AS other_agency
FROM u GROUP BY reporting_agency, service HAVING count(*) > 1
