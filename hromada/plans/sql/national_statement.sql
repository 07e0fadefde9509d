-- National panel: indicators of all communities summed per month.
WITH fiscal AS ({{fiscal_indicators}})
SELECT rep_period, count(*) AS n_cities,
       sum(total_revenues) AS total_revenues, sum(current_surplus) AS current_surplus
FROM fiscal
GROUP BY rep_period
