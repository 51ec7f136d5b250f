-- with: _observations, _shapes
eff AS (
    SELECT t.indicator_id, coalesce(f.additive, t.tagged) AS effective
    FROM (SELECT indicator_id, bool_or(coalesce(additive, FALSE)) AS tagged FROM obs GROUP BY indicator_id) t
    LEFT JOIN (SELECT DISTINCT indicator_id, additive FROM flag_overrides) f ON t.indicator_id = f.indicator_id
)
SELECT e.indicator_id, e.effective, s.saw_tooth,
       CASE WHEN s.saw_tooth AND NOT e.effective THEN 'untagged_cumulative' ELSE 'tagged_not_cumulative' END AS issue
FROM eff e JOIN shapes s ON e.indicator_id = s.indicator_id
WHERE (s.saw_tooth AND NOT e.effective) OR (e.effective AND s.within_steps >= 4 AND NOT s.saw_tooth)
