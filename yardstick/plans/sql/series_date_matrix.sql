-- with: _observations
SELECT indicator_id,
       max(CASE WHEN value_date = DATE '2016-10-01' THEN value_ytd END) AS v_2016_10,
       max(CASE WHEN value_date = DATE '2017-06-01' THEN value_ytd END) AS v_2017_06,
       max(CASE WHEN value_date = DATE '2017-10-01' THEN value_ytd END) AS v_2017_10,
       max(CASE WHEN value_date = DATE '2018-06-01' THEN value_ytd END) AS v_2018_06,
       max(CASE WHEN value_date = DATE '2018-10-01' THEN value_ytd END) AS v_2018_10,
       max(CASE WHEN value_date = DATE '2019-06-01' THEN value_ytd END) AS v_2019_06,
       max(CASE WHEN value_date = DATE '2019-10-01' THEN value_ytd END) AS v_2019_10,
       max(CASE WHEN value_date = DATE '2020-06-01' THEN value_ytd END) AS v_2020_06,
       max(CASE WHEN value_date = DATE '2020-10-01' THEN value_ytd END) AS v_2020_10,
       max(CASE WHEN value_date = DATE '2021-06-01' THEN value_ytd END) AS v_2021_06,
       max(CASE WHEN value_date = DATE '2021-10-01' THEN value_ytd END) AS v_2021_10,
       max(CASE WHEN value_date = DATE '2022-06-01' THEN value_ytd END) AS v_2022_06,
       max(CASE WHEN value_date = DATE '2022-10-01' THEN value_ytd END) AS v_2022_10
FROM obs WHERE month(value_date) IN (6, 10)
GROUP BY indicator_id
