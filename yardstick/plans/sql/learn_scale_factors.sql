-- with: _observations, _candidates, _scales
SELECT indicator_id, scale, source FROM scales
