WITH flags AS (SELECT DISTINCT indicator_id, additive FROM flag_overrides),
listed_scales AS (SELECT DISTINCT indicator_id, scale FROM scale_overrides)
SELECT coalesce(f.indicator_id, s.indicator_id) AS indicator_id, f.additive, s.scale
FROM flags f FULL OUTER JOIN listed_scales s ON f.indicator_id = s.indicator_id
