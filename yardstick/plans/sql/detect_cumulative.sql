-- with: _observations, _shapes
SELECT indicator_id, within_steps, within_not_falling, cross_steps, cross_falling, saw_tooth FROM shapes
