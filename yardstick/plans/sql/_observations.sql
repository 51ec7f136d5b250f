obs AS (
    SELECT DISTINCT
        indicator_id, indicator_name, reporting_agency, service, goal, direction,
        CASE critical WHEN 'Yes' THEN TRUE WHEN 'No' THEN FALSE END AS critical,
        measurement_type,
        CASE additive WHEN 'Yes' THEN TRUE WHEN 'No' THEN FALSE END AS additive,
        CAST(try_strptime(value_date, '%m/%d/%Y') AS DATE) AS value_date,
        fiscal_year,
        CASE WHEN isnan(value_ytd) THEN NULL ELSE value_ytd END AS value_ytd,
        CASE WHEN isnan(target) THEN NULL ELSE target END AS target
    FROM observations
)
