WITH distinct_rows AS (SELECT DISTINCT * FROM observations),
lags AS (
    SELECT reporting_agency,
           date_diff('day', CAST(strptime(value_date, '%m/%d/%Y') AS DATE), CAST(created_on AS DATE)) AS lag_days
    FROM distinct_rows
)
SELECT reporting_agency, count(*) AS rows, count(*) FILTER (WHERE lag_days > 90) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 90) / count(*) AS late_share
FROM lags GROUP BY reporting_agency
