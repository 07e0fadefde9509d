-- Each year's total revenues on one shared calendar, last point of each year marked.
WITH f AS ({{fiscal_indicators}})
SELECT city, rep_period, CAST(year(rep_period) AS INTEGER) AS year,
       make_date(2021, month(rep_period), 1) AS overlay_date,
       strftime(rep_period, '%b') AS month_name,
       total_revenues AS value,
       rep_period = max(rep_period) OVER (PARTITION BY city, year(rep_period)) AS is_last
FROM f
