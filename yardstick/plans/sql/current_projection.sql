-- with: _observations, _candidates, _scales, _scored
SELECT indicator_id, value_ytd, scale, projected FROM projected
