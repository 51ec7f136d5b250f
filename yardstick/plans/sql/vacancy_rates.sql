WITH s AS (
    SELECT DISTINCT 'unit' AS level, agency_code, unit_code, planned, actual, vacancy_rate FROM unit_staffing
    UNION ALL
    SELECT DISTINCT 'agency', agency_code, NULL, TRY_CAST(replace(planned, ',', '') AS BIGINT),
           TRY_CAST(replace(actual, ',', '') AS BIGINT), vacancy_rate
    FROM agency_staffing
)
SELECT level, agency_code, unit_code, planned, actual, planned - actual AS vacancies,
       (planned - actual) / nullif(planned, 0) AS vacancy_rate, vacancy_rate AS given_rate,
       vacancy_rate = round(round((planned - actual) / nullif(planned, 0), 3), 2) AS matches
FROM s
