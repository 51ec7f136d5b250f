-- with: _observations, _candidates
listed_scales AS (
    SELECT DISTINCT indicator_id, CAST(scale AS DOUBLE) AS scale FROM scale_overrides
),
years AS (
    SELECT CAST(unnest(range(2018, 2023)) AS INTEGER) AS year
),
known AS (
    SELECT y.year, c.indicator_id, c.fiscal_year,
           max(CASE WHEN month(value_date) = 10 THEN value_ytd END)
               / nullif(max(CASE WHEN month(value_date) = 6 THEN value_ytd END), 0) AS ratio
    FROM years y JOIN candidates c ON c.value_date <= make_date(y.year - 1, 10, 1)
    GROUP BY y.year, c.indicator_id, c.fiscal_year
),
learned AS (
    SELECT year, indicator_id, avg(ratio) AS scale FROM known GROUP BY year, indicator_id
),
junes AS (
    SELECT indicator_id, fiscal_year, value_ytd AS total FROM obs
    WHERE month(value_date) = 6 AND day(value_date) = 1
),
octobers AS (
    SELECT y.year, o.measurement_type, o.direction, o.target, j.total, p.total AS before, o.value_ytd,
           CASE WHEN l.indicator_id IS NULL THEN s.scale
                WHEN s.indicator_id IS NOT NULL THEN CAST(0.333 AS DOUBLE)
                ELSE l.scale END AS scale
    FROM years y
    JOIN obs o ON o.value_date = make_date(y.year - 1, 10, 1)
    JOIN junes j ON j.indicator_id = o.indicator_id AND j.fiscal_year = y.year
    LEFT JOIN junes p ON p.indicator_id = o.indicator_id AND p.fiscal_year = y.year - 1
    LEFT JOIN learned l ON l.indicator_id = o.indicator_id AND l.year = y.year
    LEFT JOIN listed_scales s ON s.indicator_id = o.indicator_id
    WHERE o.value_ytd IS NOT NULL AND o.direction <> 'None' AND o.service <> ''
),
projected AS (
    SELECT *, CASE WHEN scale IS NULL THEN value_ytd ELSE value_ytd / nullif(scale, 0) END AS projected FROM octobers
),
judged AS (
    SELECT *,
           CASE direction WHEN 'Up' THEN projected >= target ELSE projected <= target END AS goal_foretold,
           CASE direction WHEN 'Up' THEN total >= target ELSE total <= target END AS goal_came,
           CASE direction WHEN 'Up' THEN projected >= before ELSE projected <= before END AS trend_foretold,
           CASE direction WHEN 'Up' THEN total >= before ELSE total <= before END AS trend_came
    FROM projected WHERE projected IS NOT NULL AND total IS NOT NULL
)
SELECT year AS fiscal_year, measurement_type, count(*) AS indicators,
       median(abs(projected - total) / nullif(abs(total), 0)) AS median_error,
       count(target) AS goal_judged,
       count(*) FILTER (WHERE goal_foretold = goal_came) AS goal_confirmed,
       count(before) AS trend_judged,
       count(*) FILTER (WHERE trend_foretold = trend_came) AS trend_confirmed
FROM judged
GROUP BY year, measurement_type
