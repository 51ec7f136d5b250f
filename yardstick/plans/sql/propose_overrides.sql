-- with: _observations, _shapes, _naive_scored
SELECT indicator_id, kind, additive, scale FROM proposals
