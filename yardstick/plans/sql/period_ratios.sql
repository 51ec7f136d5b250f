-- with: _observations, _candidates
SELECT indicator_id, fiscal_year, october, june, october / nullif(june, 0) AS ratio FROM ratios
