-- with: _observations, _candidates, _scales, _scored
SELECT critical, goal_verdict, trend_1y, trend_3y, trend_5y,
       count(*) AS rows, count(DISTINCT indicator_id) AS indicators
FROM scored
GROUP BY critical, goal_verdict, trend_1y, trend_3y, trend_5y
