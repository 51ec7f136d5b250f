snapshot AS (
    SELECT * FROM obs
    WHERE value_date = DATE '2022-10-01' AND value_ytd IS NOT NULL
      AND direction <> 'None' AND service <> ''
),
projected AS (
    SELECT s.*, sc.scale,
           CASE WHEN sc.scale IS NULL THEN s.value_ytd
                WHEN sc.scale = 0 THEN NULL
                ELSE s.value_ytd / sc.scale END AS projected
    FROM snapshot s LEFT JOIN scales sc ON s.indicator_id = sc.indicator_id
),
junes AS (
    SELECT indicator_id, fiscal_year, value_ytd AS total
    FROM obs
    WHERE month(value_date) = 6 AND day(value_date) = 1 AND fiscal_year < 2023
),
hist AS (
    SELECT indicator_id,
           max(CASE WHEN fiscal_year = 2018 THEN total END) AS fy_2018,
           max(CASE WHEN fiscal_year = 2019 THEN total END) AS fy_2019,
           max(CASE WHEN fiscal_year = 2020 THEN total END) AS fy_2020,
           max(CASE WHEN fiscal_year = 2021 THEN total END) AS fy_2021,
           max(CASE WHEN fiscal_year = 2022 THEN total END) AS fy_2022,
           avg(CASE WHEN fiscal_year BETWEEN 2020 AND 2022 THEN total END) AS avg_3y,
           avg(CASE WHEN fiscal_year BETWEEN 2018 AND 2022 THEN total END) AS avg_5y
    FROM junes
    GROUP BY indicator_id
),
judged AS (
    SELECT p.*, h.fy_2018, h.fy_2019, h.fy_2020, h.fy_2021, h.fy_2022, h.avg_3y, h.avg_5y,
           CASE WHEN p.direction = 'Up' AND p.projected >= p.target THEN 'Met_Goal'
                WHEN p.direction = 'Down' AND p.projected <= p.target THEN 'Met_Goal'
                WHEN p.direction = 'Up' AND p.projected < p.target THEN 'Did_Not_Meet'
                WHEN p.direction = 'Down' AND p.projected > p.target THEN 'Did_Not_Meet' END AS goal_verdict,
           CASE WHEN p.direction = 'Up' AND p.projected >= h.fy_2022 THEN 'Improving'
                WHEN p.direction = 'Down' AND p.projected <= h.fy_2022 THEN 'Improving'
                WHEN p.direction = 'Up' AND p.projected < h.fy_2022 THEN 'Not_Improving'
                WHEN p.direction = 'Down' AND p.projected > h.fy_2022 THEN 'Not_Improving' END AS trend_1y,
           CASE WHEN p.direction = 'Up' AND p.projected >= h.avg_3y THEN 'Improving'
                WHEN p.direction = 'Down' AND p.projected <= h.avg_3y THEN 'Improving'
                WHEN p.direction = 'Up' AND p.projected < h.avg_3y THEN 'Not_Improving'
                WHEN p.direction = 'Down' AND p.projected > h.avg_3y THEN 'Not_Improving' END AS trend_3y,
           CASE WHEN p.direction = 'Up' AND p.projected >= h.avg_5y THEN 'Improving'
                WHEN p.direction = 'Down' AND p.projected <= h.avg_5y THEN 'Improving'
                WHEN p.direction = 'Up' AND p.projected < h.avg_5y THEN 'Not_Improving'
                WHEN p.direction = 'Down' AND p.projected > h.avg_5y THEN 'Not_Improving' END AS trend_5y
    FROM projected p LEFT JOIN hist h ON p.indicator_id = h.indicator_id
),
xwalk AS (
    SELECT DISTINCT reporting_agency, service, agency_code, unit_code, unit_name
    FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL
      AND agency_code <> '#N/A' AND unit_code <> '#N/A'
),
scored AS (
    SELECT j.*, x.agency_code, x.unit_code, x.unit_name, x.agency_code || x.unit_code AS unit_key
    FROM judged j
    LEFT JOIN xwalk x ON j.reporting_agency = x.reporting_agency AND j.service = x.service
)
