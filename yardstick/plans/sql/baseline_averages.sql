-- with: _observations
totals AS (
    SELECT DISTINCT indicator_id, fiscal_year, value_ytd AS total
    FROM obs
    WHERE month(value_date) = 6 AND day(value_date) = 1 AND fiscal_year < 2023 AND value_ytd IS NOT NULL
),
years AS (SELECT range::INTEGER AS fiscal_year FROM range(2018, 2024)),
pairs AS (
    SELECT t.indicator_id, y.fiscal_year, t.fiscal_year AS source_year, t.total
    FROM totals t JOIN years y ON t.fiscal_year BETWEEN y.fiscal_year - 5 AND y.fiscal_year - 1
)
SELECT indicator_id, fiscal_year,
       max(CASE WHEN source_year = fiscal_year - 1 THEN total END) AS prior_1y,
       avg(CASE WHEN source_year >= fiscal_year - 3 THEN total END) AS avg_3y,
       avg(total) AS avg_5y,
       count(total) AS n_5y
FROM pairs
GROUP BY indicator_id, fiscal_year
