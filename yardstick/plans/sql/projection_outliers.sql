-- with: _observations, _candidates, _scales, _scored
r AS (SELECT indicator_id, projected, avg_5y, projected / nullif(avg_5y, 0) AS ratio FROM judged)
SELECT indicator_id, projected, avg_5y, ratio, CASE WHEN ratio < 0.75 THEN 'low' ELSE 'high' END AS side
FROM r WHERE ratio < 0.75 OR ratio > 1.5
