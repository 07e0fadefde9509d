-- Income of 2021 and 2024 side by side per community and month.
WITH panel AS ({{indicator_panel}})
SELECT city, CAST(month(rep_period) AS INTEGER) AS month,
       max(CASE WHEN year(rep_period) = 2021 THEN income END) AS base,
       max(CASE WHEN year(rep_period) = 2024 THEN income END) AS current
FROM panel
WHERE year(rep_period) IN (2021, 2024)
GROUP BY city, month(rep_period)
