-- Year-end revenues projected from the latest month of 2024 and earlier years' ratios.
WITH f AS (
    SELECT city, year(rep_period) AS year, CAST(month(rep_period) AS INTEGER) AS month, total_revenues
    FROM ({{fiscal_indicators}})
), latest AS (
    SELECT f.city, f.month, f.total_revenues AS ytd_revenues
    FROM f
    WHERE f.year = 2024 AND f.month = (SELECT max(month) FROM f g WHERE g.city = f.city AND g.year = 2024)
      AND f.month < 12
), r AS (
    SELECT l.city, avg(e.total_revenues / m.total_revenues) AS seasonal_ratio, count(*) AS n_years
    FROM latest l
    JOIN f m ON m.city = l.city AND m.month = l.month AND m.year < 2024 AND m.total_revenues <> 0
    JOIN f e ON e.city = m.city AND e.year = m.year AND e.month = 12
    GROUP BY l.city
)
SELECT l.city, l.month, l.ytd_revenues, coalesce(r.n_years, 0) AS n_years, r.seasonal_ratio,
       l.ytd_revenues * r.seasonal_ratio AS projected
FROM latest l LEFT JOIN r ON r.city = l.city
