listed_scales AS (
    SELECT DISTINCT indicator_id, CAST(scale AS DOUBLE) AS scale FROM scale_overrides
),
learned AS (
    SELECT indicator_id,
           avg(october / nullif(june, 0)) AS scale,
           CAST(count(october / nullif(june, 0)) AS BIGINT) AS years
    FROM ratios
    GROUP BY indicator_id
),
scales AS (
    SELECT l.indicator_id,
           CASE WHEN s.indicator_id IS NOT NULL THEN CAST(0.333 AS DOUBLE) ELSE l.scale END AS scale,
           CASE WHEN s.indicator_id IS NOT NULL THEN 'replaced' ELSE 'learned' END AS source,
           l.scale AS learned_scale,
           l.years
    FROM learned l LEFT JOIN listed_scales s ON l.indicator_id = s.indicator_id
    UNION ALL
    SELECT s.indicator_id, s.scale, 'appended', NULL, CAST(0 AS BIGINT)
    FROM listed_scales s
    WHERE s.indicator_id NOT IN (SELECT indicator_id FROM learned)
)
