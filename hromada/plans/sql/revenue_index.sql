-- Like-for-like revenue growth against the same month a year before, chained from 2021 = 100.
WITH RECURSIVE fiscal AS (
    SELECT city, rep_period, total_revenues FROM ({{fiscal_indicators}})
), months AS (
    SELECT n.rep_period, count(b.city) AS n_cities,
           sum(n.total_revenues) FILTER (WHERE b.city IS NOT NULL) AS now, sum(b.total_revenues) AS earlier
    FROM fiscal n LEFT JOIN fiscal b ON b.city = n.city AND b.rep_period = n.rep_period - INTERVAL 1 YEAR
    WHERE n.rep_period >= DATE '2021-01-01'
    GROUP BY n.rep_period
), grown AS (
    SELECT rep_period, n_cities, CASE WHEN earlier <> 0 THEN now / earlier - 1 END AS growth FROM months
), chain AS (
    SELECT rep_period, CAST(100 AS DOUBLE) AS revenue_index FROM grown WHERE year(rep_period) = 2021
    UNION ALL
    SELECT g.rep_period, c.revenue_index * (1 + g.growth)
    FROM chain c JOIN grown g ON g.rep_period = c.rep_period + INTERVAL 1 YEAR
)
SELECT g.rep_period, g.n_cities, g.growth, c.revenue_index FROM grown g LEFT JOIN chain c USING (rep_period)
