WITH units AS (
    SELECT agency_code, unit_code FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
    UNION
    SELECT agency_code, unit_code FROM unit_staffing
),
labelled AS (SELECT agency_code || unit_code AS unit_key, agency_code, unit_code FROM units),
shared AS (SELECT unit_key, count(*) AS units FROM labelled GROUP BY unit_key HAVING count(*) > 1)
SELECT l.unit_key, l.agency_code, l.unit_code, s.units FROM labelled l JOIN shared s ON l.unit_key = s.unit_key
