WITH stacked AS (
    SELECT indicator_id, CAST(strptime(value_date, '%m/%d/%Y') AS DATE) AS d, attribute, value
    FROM observations
    UNPIVOT (value FOR attribute IN (indicator_name, reporting_agency, service, goal, direction,
                                     critical, measurement_type, additive))
),
agg AS (
    SELECT indicator_id, attribute, count(DISTINCT value) AS values,
           arg_min(value, struct_pack(d, value)) AS first_value,
           arg_max(value, struct_pack(d, value)) AS last_value
    FROM stacked WHERE value IS NOT NULL
    GROUP BY indicator_id, attribute
)
SELECT indicator_id, attribute, values, first_value, last_value FROM agg WHERE values > 1
