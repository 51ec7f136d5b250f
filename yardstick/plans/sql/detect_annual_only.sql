-- with: _observations, _shapes
SELECT indicator_id, past_years FROM annual_only
