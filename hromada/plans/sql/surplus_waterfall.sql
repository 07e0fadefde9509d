-- Eleven-step bridge of current surplus from 2021 to 2024 at the latest month any
-- community reported in 2024.
WITH f AS ({{fiscal_indicators}}),
y AS (SELECT *, year(rep_period) AS year, CAST(month(rep_period) AS INTEGER) AS month FROM f),
mm AS (SELECT max(month) AS m FROM y WHERE year = 2024),
cur AS (SELECT * FROM y WHERE year = 2024 AND month = (SELECT m FROM mm)),
base AS (SELECT * FROM y WHERE year = 2021 AND month = (SELECT m FROM mm)),
j AS (
    SELECT c.city, c.rep_period, c.month AS m, b.current_surplus AS b_cs, c.current_surplus AS c_cs,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.tax_revenues, 0) - coalesce(b.tax_revenues, 0) END AS d1,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.non_tax_revenues, 0) - coalesce(b.non_tax_revenues, 0) END AS d2,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.incoming_transfers, 0) - coalesce(b.incoming_transfers, 0) END AS d3,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.staff_costs, 0) - coalesce(b.staff_costs, 0) END AS d4,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.purchases_of_materials, 0) - coalesce(b.purchases_of_materials, 0) END AS d5,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.other_opex, 0) - coalesce(b.other_opex, 0) END AS d6,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.utility_payments, 0) - coalesce(b.utility_payments, 0) END AS d7,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.outgoing_transfers, 0) - coalesce(b.outgoing_transfers, 0) END AS d8,
           CASE WHEN b.city IS NOT NULL THEN coalesce(c.interest, 0) - coalesce(b.interest, 0) END AS d9
    FROM cur c LEFT JOIN base b ON b.city = c.city
), steps AS (
    SELECT city, rep_period, 0 AS step, 'Current surplus ' || chr(10) || CAST(m AS VARCHAR) || 'm 2021' AS key, b_cs AS value FROM j UNION ALL
    SELECT city, rep_period, 1, 'Tax revenues', d1 FROM j UNION ALL
    SELECT city, rep_period, 2, 'Non-tax revenues', d2 FROM j UNION ALL
    SELECT city, rep_period, 3, 'Incoming transfers', d3 FROM j UNION ALL
    SELECT city, rep_period, 4, 'Staff costs', d4 FROM j UNION ALL
    SELECT city, rep_period, 5, 'Purchases of materials', d5 FROM j UNION ALL
    SELECT city, rep_period, 6, 'Other opex', d6 FROM j UNION ALL
    SELECT city, rep_period, 7, 'Utility payments', d7 FROM j UNION ALL
    SELECT city, rep_period, 8, 'Outgoing transfers', d8 FROM j UNION ALL
    SELECT city, rep_period, 9, 'Interest', d9 FROM j UNION ALL
    SELECT city, rep_period, 10, 'Current surplus ' || chr(10) || CAST(m AS VARCHAR) || 'm 2024', c_cs FROM j
), acc AS (
    SELECT *,
           lead(key) OVER (PARTITION BY city ORDER BY step) AS next_key,
           CASE WHEN step = 10 THEN value
                ELSE sum(value) OVER (PARTITION BY city ORDER BY step ROWS UNBOUNDED PRECEDING) END AS accu
    FROM steps
)
SELECT city, rep_period, 2024 AS year, CAST(step AS INTEGER) AS step, key, value, next_key, accu,
       CASE WHEN step IN (0, 10) THEN 0.0
            ELSE coalesce(lag(accu) OVER (PARTITION BY city ORDER BY step), 0.0) END AS prior,
       CASE WHEN step IN (0, 10) THEN 'Total' WHEN value >= 0 THEN 'Increase'
            WHEN value < 0 THEN 'Decrease' END AS kind
FROM acc
