SELECT DISTINCT reporting_agency, service, agency_code, unit_code, unit_name, agency_code || unit_code AS unit_key
FROM crosswalk
WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
