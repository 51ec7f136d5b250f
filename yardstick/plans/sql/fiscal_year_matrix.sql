-- with: _observations, _candidates, _scales, _scored
SELECT p.indicator_id, p.direction, p.critical,
       max(CASE WHEN j.fiscal_year = 2017 THEN j.total END) AS fy_2017,
       max(CASE WHEN j.fiscal_year = 2018 THEN j.total END) AS fy_2018,
       max(CASE WHEN j.fiscal_year = 2019 THEN j.total END) AS fy_2019,
       max(CASE WHEN j.fiscal_year = 2020 THEN j.total END) AS fy_2020,
       max(CASE WHEN j.fiscal_year = 2021 THEN j.total END) AS fy_2021,
       max(CASE WHEN j.fiscal_year = 2022 THEN j.total END) AS fy_2022,
       any_value(p.projected) AS fy_2023
FROM projected p LEFT JOIN junes j ON p.indicator_id = j.indicator_id
GROUP BY p.indicator_id, p.direction, p.critical
