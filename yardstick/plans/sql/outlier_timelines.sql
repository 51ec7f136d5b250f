-- with: _observations, _candidates, _scales, _scored
out_ids AS (
    SELECT indicator_id FROM judged
    WHERE projected / nullif(avg_5y, 0) < 0.75 OR projected / nullif(avg_5y, 0) > 1.5
)
SELECT DISTINCT indicator_id, value_date, fiscal_year, value_ytd, measurement_type, additive
FROM obs WHERE indicator_id IN (SELECT indicator_id FROM out_ids)
