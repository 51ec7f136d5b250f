-- with: _observations
flags AS (
    SELECT DISTINCT indicator_id, additive FROM flag_overrides
),
taught AS (
    SELECT o.indicator_id, o.fiscal_year, month(o.value_date) AS month, o.value_ytd
    FROM obs o LEFT JOIN flags f ON o.indicator_id = f.indicator_id
    WHERE COALESCE(f.additive, o.additive)
      AND (o.measurement_type IN ('Number', 'Currency', 'TimeSpan') OR f.indicator_id IS NOT NULL)
),
ratios AS (
    SELECT t.indicator_id, t.fiscal_year, t.month, t.value_ytd / nullif(j.value_ytd, 0) AS ratio
    FROM taught t
    JOIN taught j ON j.indicator_id = t.indicator_id AND j.fiscal_year = t.fiscal_year AND j.month = 6
),
shares AS (
    SELECT o.indicator_id, o.value_date, avg(r.ratio) AS share
    FROM obs o
    JOIN ratios r ON r.indicator_id = o.indicator_id AND r.month = month(o.value_date) AND r.fiscal_year < o.fiscal_year
    GROUP BY o.indicator_id, o.value_date
),
projected AS (
    SELECT o.*, CASE WHEN s.share IS NULL THEN o.value_ytd ELSE o.value_ytd / nullif(s.share, 0) END AS projected
    FROM obs o LEFT JOIN shares s ON s.indicator_id = o.indicator_id AND s.value_date = o.value_date
    WHERE o.value_date BETWEEN DATE '2017-07-01' AND DATE '2022-10-01'
      AND o.value_ytd IS NOT NULL AND o.direction <> 'None' AND o.service <> ''
),
judged AS (
    SELECT reporting_agency, service, value_date,
           CASE WHEN direction = 'Up' THEN projected >= target
                WHEN direction = 'Down' THEN projected <= target END AS met
    FROM projected
),
xwalk AS (
    SELECT DISTINCT reporting_agency, service, agency_code, unit_code, unit_name FROM crosswalk
    WHERE agency_code IS NOT NULL AND unit_code IS NOT NULL AND agency_code <> '#N/A' AND unit_code <> '#N/A'
)
SELECT x.agency_code, j.value_date,
       count(*) FILTER (WHERE met) AS goal_met,
       count(*) FILTER (WHERE NOT met) AS goal_not_met,
       count(*) FILTER (WHERE met IS NULL) AS goal_unknown,
       count(*) FILTER (WHERE met) / nullif(count(met), 0) AS success_rate
FROM judged j LEFT JOIN xwalk x ON j.reporting_agency = x.reporting_agency AND j.service = x.service
GROUP BY x.agency_code, j.value_date
