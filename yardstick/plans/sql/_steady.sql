grouped AS (
    SELECT r.*, r.october / nullif(r.june, 0) AS ratio,
           CASE WHEN t.latest IN ('Number', 'Currency', 'TimeSpan') THEN t.latest ELSE 'other' END AS grp
    FROM ratios r JOIN (
        SELECT indicator_id, arg_max_null(measurement_type, value_date) AS latest FROM candidates GROUP BY 1
    ) t ON r.indicator_id = t.indicator_id
),
-- Year 9999 stands for now, when all years are known.
series AS (
    SELECT y.judged, g.grp, g.indicator_id,
           count(ratio) FILTER (fiscal_year < y.judged) AS years,
           avg(ratio) FILTER (fiscal_year < y.judged) AS plain,
           coalesce(var_pop(ratio) FILTER (fiscal_year < y.judged), 0) AS spread,
           max(october) FILTER (fiscal_year = y.judged) AS october,
           max(june) FILTER (fiscal_year = y.judged) AS june
    FROM grouped g JOIN (SELECT unnest([2018, 2019, 2020, 2021, 2022, 9999]) AS judged) y ON g.fiscal_year <= y.judged
    GROUP BY ALL
),
middles AS (
    SELECT judged, grp, sum(years * plain) / sum(years) AS middle, count(*) AS members, sum(years) AS n,
           sum(years * years) AS squares, sum(years * spread) / nullif(sum(years - 1), 0) AS within
    FROM series WHERE years > 0 GROUP BY 1, 2
),
spreads AS (
    SELECT m.judged, m.grp, any_value(m.middle) AS middle, any_value(m.within) AS within,
           CASE WHEN any_value(m.members) > 1 AND any_value(m.within) IS NOT NULL THEN
               greatest(0, (sum(s.years * (s.plain - m.middle) ** 2) - (any_value(m.members) - 1) * any_value(m.within))
                           / (any_value(m.n) - any_value(m.squares) / any_value(m.n)))
           END AS between_series
    FROM middles m JOIN series s ON m.judged = s.judged AND m.grp = s.grp AND s.years > 0
    GROUP BY 1, 2
),
steady AS (
    SELECT s.*,
           CASE WHEN s.years = 0 THEN middle
                WHEN plain = 0 THEN 0
                ELSE middle + (plain - middle)
                     * coalesce(s.years * between_series / nullif(s.years * between_series + within, 0), 1)
           END AS scale
    FROM series s LEFT JOIN spreads p ON s.judged = p.judged AND s.grp = p.grp
)
