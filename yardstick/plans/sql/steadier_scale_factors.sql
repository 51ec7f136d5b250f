-- with: _observations, _candidates, _steady
listed_scales AS (
    SELECT DISTINCT indicator_id, CAST(scale AS DOUBLE) AS scale FROM scale_overrides
),
now AS (SELECT * FROM steady WHERE judged = 9999)
SELECT coalesce(n.indicator_id, l.indicator_id) AS indicator_id,
       CASE WHEN n.indicator_id IS NULL THEN l.scale WHEN l.indicator_id IS NULL THEN n.scale ELSE 0.333 END AS scale,
       CASE WHEN n.indicator_id IS NULL THEN 'appended' WHEN l.indicator_id IS NULL THEN 'learned' ELSE 'replaced' END AS source,
       coalesce(n.years, 0) AS years
FROM now n FULL JOIN listed_scales l ON n.indicator_id = l.indicator_id
