agency_staff AS (
    SELECT agency_code, agency_name,
           TRY_CAST(replace(planned, ',', '') AS BIGINT) AS planned,
           TRY_CAST(replace(actual, ',', '') AS BIGINT) AS actual,
           vacancy_rate
    FROM agency_staffing
),
unit_staff AS (
    SELECT DISTINCT agency_code, unit_code, planned, actual, vacancy_rate FROM unit_staffing
),
unit_counts AS (
    SELECT critical, agency_code, unit_code,
           CASE WHEN agency_code IS NULL THEN NULL ELSE reporting_agency END AS reporting_agency,
           CASE WHEN agency_code IS NULL THEN NULL ELSE unit_name END AS unit_name,
           goal_verdict, trend_1y, trend_5y
    FROM scored
)
