-- with: _observations, _candidates, _scales
SELECT s.indicator_id, s.scale AS listed_scale, l.scale AS learned_scale,
       CASE WHEN l.indicator_id IS NOT NULL THEN 'replaced' ELSE 'appended' END AS action,
       CASE WHEN l.indicator_id IS NOT NULL THEN CAST(0.333 AS DOUBLE) ELSE s.scale END AS final_scale
FROM listed_scales s LEFT JOIN learned l ON s.indicator_id = l.indicator_id
