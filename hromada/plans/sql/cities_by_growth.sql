-- Communities split by whether their year-on-year change is positive.
WITH change AS ({{yoy_change}})
SELECT is_growth, count(*) AS n_cities, list(city ORDER BY city) AS cities
FROM change
GROUP BY is_growth
