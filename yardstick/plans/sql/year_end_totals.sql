-- with: _observations
SELECT DISTINCT indicator_id, fiscal_year, value_ytd AS total
FROM obs
WHERE month(value_date) = 6 AND day(value_date) = 1 AND fiscal_year < 2023
