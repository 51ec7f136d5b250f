-- with: _observations, _candidates
SELECT DISTINCT indicator_id, value_date, fiscal_year, measurement_type, value_ytd, listed FROM candidates
