SELECT indicator_id, value_date, count(*) AS versions
FROM (SELECT DISTINCT * EXCLUDE (created_on) FROM observations)
GROUP BY indicator_id, value_date
HAVING count(*) > 1
