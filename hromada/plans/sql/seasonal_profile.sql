-- Mean share of the year's revenues booked by each month, complete years only.
WITH f AS (
    SELECT city, year(rep_period) AS year, CAST(month(rep_period) AS INTEGER) AS month, total_revenues
    FROM ({{fiscal_indicators}})
), c AS (
    SELECT city, year, max(total_revenues) FILTER (WHERE month = 12) AS tr12
    FROM f GROUP BY city, year
    HAVING count(*) = 12 AND max(total_revenues) FILTER (WHERE month = 12) <> 0
)
SELECT f.city, f.month, avg(f.total_revenues / c.tr12) AS share, count(*) AS n_years
FROM f JOIN c ON c.city = f.city AND c.year = f.year
GROUP BY f.city, f.month
