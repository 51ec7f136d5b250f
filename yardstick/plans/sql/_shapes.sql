series AS (
    SELECT indicator_id, value_date, fiscal_year, value_ytd,
           lag(fiscal_year) OVER w AS prev_fy, lag(value_ytd) OVER w AS prev_v
    FROM (SELECT DISTINCT indicator_id, value_date, fiscal_year, value_ytd FROM obs WHERE value_ytd IS NOT NULL)
    WINDOW w AS (PARTITION BY indicator_id ORDER BY value_date)
),
step_counts AS (
    SELECT indicator_id,
           count(*) FILTER (WHERE prev_fy = fiscal_year) AS within_steps,
           count(*) FILTER (WHERE prev_fy = fiscal_year AND value_ytd >= prev_v) AS within_not_falling,
           count(*) FILTER (WHERE prev_fy + 1 = fiscal_year) AS cross_steps,
           count(*) FILTER (WHERE prev_fy + 1 = fiscal_year AND value_ytd < prev_v) AS cross_falling
    FROM series GROUP BY indicator_id
),
shapes AS (
    SELECT ids.indicator_id,
           coalesce(within_steps, 0) AS within_steps,
           coalesce(within_not_falling, 0) AS within_not_falling,
           coalesce(cross_steps, 0) AS cross_steps,
           coalesce(cross_falling, 0) AS cross_falling,
           coalesce(within_steps >= 4 AND within_not_falling * 10 >= within_steps * 9
                    AND cross_steps >= 2 AND cross_falling * 10 >= cross_steps * 8, FALSE) AS saw_tooth
    FROM (SELECT DISTINCT indicator_id FROM obs) ids LEFT JOIN step_counts s ON ids.indicator_id = s.indicator_id
),
per_year AS (
    SELECT indicator_id, fiscal_year, count(value_ytd) AS n FROM obs GROUP BY indicator_id, fiscal_year
),
annual_only AS (
    SELECT indicator_id, count(*) FILTER (WHERE n > 0) AS past_years
    FROM per_year
    WHERE fiscal_year < 2023
    GROUP BY indicator_id
    HAVING count(*) FILTER (WHERE n > 0) >= 2 AND count(*) FILTER (WHERE n > 1) = 0
       AND indicator_id IN (SELECT indicator_id FROM obs WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL)
)
