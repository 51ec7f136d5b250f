WITH a AS (SELECT fiscal_year, count(*) AS rows FROM observations GROUP BY fiscal_year),
d AS (
    SELECT fiscal_year, count(*) AS distinct_rows, count(DISTINCT indicator_id) AS indicators
    FROM (SELECT DISTINCT * FROM observations) GROUP BY fiscal_year
)
SELECT a.fiscal_year, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated_rows, d.indicators
FROM a JOIN d ON a.fiscal_year = d.fiscal_year
