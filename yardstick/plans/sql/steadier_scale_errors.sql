-- with: _observations, _candidates, _steady
errors AS (
    SELECT judged, years,
           abs(CASE WHEN plain IS NULL THEN october ELSE october / nullif(plain, 0) END - june) / nullif(abs(june), 0) AS plain_miss,
           abs(CASE WHEN scale IS NULL THEN october ELSE october / nullif(scale, 0) END - june) / nullif(abs(june), 0) AS steady_miss
    FROM steady WHERE judged < 9999
)
SELECT judged AS fiscal_year, years, count(*) AS indicators, avg(plain_miss) AS plain_error, avg(steady_miss) AS steady_error,
       count(*) FILTER (steady_miss < plain_miss - 1e-9) AS closer,
       count(*) FILTER (steady_miss > plain_miss + 1e-9) AS farther
FROM errors WHERE plain_miss IS NOT NULL AND steady_miss IS NOT NULL
GROUP BY judged, years
