-- with: _observations
SELECT DISTINCT indicator_id, value_date, fiscal_year, value_ytd FROM obs
