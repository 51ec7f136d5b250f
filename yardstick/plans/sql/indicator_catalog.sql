-- with: _observations
firsts AS (
    SELECT indicator_id,
           arg_min(struct_pack(indicator_name, reporting_agency, service, goal, direction, critical,
                               measurement_type, additive),
                   struct_pack(value_date, indicator_name, reporting_agency, service, goal, direction,
                               critical, measurement_type, additive)) AS a,
           min(value_date) AS first_date, max(value_date) AS last_date,
           count(DISTINCT value_date) AS reports
    FROM obs GROUP BY indicator_id
)
SELECT indicator_id, a.indicator_name, a.reporting_agency, a.service, a.goal, a.direction, a.critical,
       a.measurement_type, a.additive, first_date, last_date, reports
FROM firsts
