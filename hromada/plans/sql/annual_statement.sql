-- Each community's indicators at its latest month of every year.
WITH fiscal AS ({{fiscal_indicators}}),
ym AS (
    SELECT city, CAST(year(rep_period) AS INTEGER) AS year, CAST(month(rep_period) AS INTEGER) AS month,
           total_revenues, current_surplus
    FROM fiscal
)
SELECT city, year, month, total_revenues, current_surplus
FROM ym
WHERE (city, year, month) IN (SELECT city, year, max(month) FROM ym GROUP BY city, year)
