-- with: _observations, _candidates, _scales, _scored
SELECT indicator_id, indicator_name, reporting_agency, service, goal, direction, critical,
       agency_code, unit_code, unit_name, unit_key, target, projected,
       fy_2018, fy_2019, fy_2020, fy_2021, fy_2022, avg_3y, avg_5y,
       goal_verdict, trend_1y, trend_3y, trend_5y
FROM scored
