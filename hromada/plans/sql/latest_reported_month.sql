-- Latest month reported in each year and how many communities reached it.
WITH fiscal AS ({{fiscal_indicators}}),
ym AS (
    SELECT DISTINCT city, CAST(year(rep_period) AS INTEGER) AS year, CAST(month(rep_period) AS INTEGER) AS month
    FROM fiscal
), y AS (
    SELECT year, max(month) AS month, count(DISTINCT city) AS n_cities_year FROM ym GROUP BY year
)
SELECT y.year, y.month,
       (SELECT count(*) FROM ym WHERE ym.year = y.year AND ym.month = y.month) AS n_cities,
       y.n_cities_year
FROM y
