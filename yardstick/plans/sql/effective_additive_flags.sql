-- with: _observations
tags AS (SELECT indicator_id, bool_or(coalesce(additive, FALSE)) AS tagged FROM obs GROUP BY indicator_id),
flags AS (SELECT DISTINCT indicator_id, additive FROM flag_overrides)
SELECT t.indicator_id, t.tagged, f.additive AS override,
       coalesce(f.additive, t.tagged) AS effective,
       coalesce(f.additive, t.tagged) <> t.tagged AS changed
FROM tags t LEFT JOIN flags f ON t.indicator_id = f.indicator_id
