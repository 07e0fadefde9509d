-- Months missing strictly inside each community's reporting span.
WITH fiscal AS ({{fiscal_indicators}}),
span AS (SELECT city, min(rep_period) AS lo, max(rep_period) AS hi FROM fiscal GROUP BY city),
months AS (
    SELECT city, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS rep_period FROM span
)
SELECT m.city, m.rep_period
FROM months m
ANTI JOIN fiscal f ON f.city = m.city AND f.rep_period = m.rep_period
