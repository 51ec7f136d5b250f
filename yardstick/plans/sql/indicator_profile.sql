-- with: _observations
firsts AS (
    SELECT indicator_id,
           arg_min(struct_pack(direction, critical),
                   struct_pack(value_date, indicator_name, reporting_agency, service, goal, direction,
                               critical, measurement_type, additive)) AS a
    FROM obs GROUP BY indicator_id
)
SELECT a.direction AS direction, a.critical AS critical, count(*) AS indicators FROM firsts GROUP BY ALL
