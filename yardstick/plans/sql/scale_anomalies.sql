-- with: _observations, _candidates, _scales
SELECT indicator_id, scale,
       CASE WHEN scale IS NULL THEN 'null' WHEN scale = 0 THEN 'zero' WHEN scale < 0 THEN 'negative' ELSE 'above_one' END AS kind,
       years
FROM scales
WHERE scale IS NULL OR scale <= 0 OR scale > 1
