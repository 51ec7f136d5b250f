SELECT DISTINCT 'unit' AS level, agency_code, agency_name, unit_code, unit_name, adopted, planned, actual,
       vacancy_rate, mayoral = 1 AS mayoral, large = 1 AS large
FROM unit_staffing
UNION ALL
SELECT DISTINCT 'agency', agency_code, agency_name, NULL, NULL,
       TRY_CAST(replace(adopted, ',', '') AS BIGINT), TRY_CAST(replace(planned, ',', '') AS BIGINT),
       TRY_CAST(replace(actual, ',', '') AS BIGINT), vacancy_rate, mayoral = 1, large = 1
FROM agency_staffing
