-- Latest month of 2024 against the same month of 2021, income indicator.
WITH panel AS ({{indicator_panel}}),
ym AS (
    SELECT city, year(rep_period) AS year, CAST(month(rep_period) AS INTEGER) AS month, income AS v
    FROM panel
    WHERE year(rep_period) IN (2021, 2024)
), latest AS (
    SELECT city, max(month) AS month FROM ym WHERE year = 2024 GROUP BY city
), pairs AS (
    SELECT l.city, l.month,
           (SELECT v FROM ym WHERE ym.city = l.city AND ym.month = l.month AND ym.year = 2021) AS base,
           (SELECT v FROM ym WHERE ym.city = l.city AND ym.month = l.month AND ym.year = 2024) AS current
    FROM latest l
)
SELECT city, month, base, current,
       CASE WHEN base <> 0 THEN (current - base) / base END AS pct_change,
       coalesce(CASE WHEN base <> 0 THEN (current - base) / base END > 0, false) AS is_growth,
       CAST(month AS VARCHAR) || 'm 2024' AS label
FROM pairs
