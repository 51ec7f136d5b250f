-- with: _observations, _candidates, _scales, _scored
SELECT indicator_id, direction, projected, target, goal_verdict AS verdict FROM judged
