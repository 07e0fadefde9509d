-- Communities ranked by total revenues within each year, ties sharing a rank.
WITH annual AS ({{annual_statement}})
SELECT year, city, total_revenues,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_revenues DESC) AS INTEGER) AS rank
FROM annual
