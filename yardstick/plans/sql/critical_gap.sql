-- with: _observations, _candidates, _scales, _scored
a AS (
    SELECT agency_code,
           count(*) FILTER (WHERE goal_verdict = 'Met_Goal') / nullif(count(*) FILTER (WHERE goal_verdict IS NOT NULL), 0) AS s,
           count(*) FILTER (WHERE trend_1y = 'Improving') / count(*) AS i1,
           count(*) FILTER (WHERE trend_5y = 'Improving') / count(*) AS i5
    FROM scored GROUP BY agency_code
),
c AS (
    SELECT agency_code,
           count(*) FILTER (WHERE goal_verdict = 'Met_Goal') / nullif(count(*) FILTER (WHERE goal_verdict IS NOT NULL), 0) AS s,
           count(*) FILTER (WHERE trend_1y = 'Improving') / count(*) AS i1,
           count(*) FILTER (WHERE trend_5y = 'Improving') / count(*) AS i5
    FROM scored WHERE critical GROUP BY agency_code
)
SELECT a.agency_code, a.s AS success_all, c.s AS success_critical, c.s - a.s AS success_gap,
       c.i1 - a.i1 AS improvement_1y_gap, c.i5 - a.i5 AS improvement_5y_gap
FROM a LEFT JOIN c ON a.agency_code IS NOT DISTINCT FROM c.agency_code
