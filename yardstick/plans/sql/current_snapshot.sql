-- with: _observations
SELECT indicator_id, reporting_agency, service, direction, critical, measurement_type, value_ytd, target
FROM obs
WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL AND direction <> 'None' AND service <> ''
