-- with: _observations
pairs AS (
    SELECT indicator_id, value_date, bool_or(value_ytd IS NOT NULL) AS has_value FROM obs GROUP BY ALL
)
SELECT CAST(month(value_date) AS INTEGER) AS month,
       count(DISTINCT indicator_id) FILTER (WHERE has_value) AS indicators,
       count(*) FILTER (WHERE has_value) AS rows
FROM pairs GROUP BY 1
