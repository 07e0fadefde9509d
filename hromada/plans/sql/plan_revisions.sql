-- How the revised annual plan moves during the year, per community and side.
WITH p AS (
    SELECT b.city, l.rep_period, l.side, CAST(coalesce(sum(l.zat_amt), 0) AS DECIMAL(38, 2)) AS plan
    FROM ({{_current_ledger}}) l
    JOIN budget_codes b ON b.cod_budget = l.cod_budget
    WHERE l.fund_typ = 'T'
    GROUP BY b.city, l.rep_period, l.side
), y AS (
    SELECT *, CAST(year(rep_period) AS INTEGER) AS year, CAST(month(rep_period) AS INTEGER) AS month,
           lag(plan) OVER (PARTITION BY city, year(rep_period), side ORDER BY rep_period) AS prev_plan
    FROM p
)
SELECT city, year, side, min(month) AS first_month, max(month) AS last_month,
       arg_min(plan, month) AS first_plan, arg_max(plan, month) AS last_plan,
       CAST(count(*) FILTER (WHERE prev_plan IS NOT NULL AND prev_plan <> plan) AS BIGINT) AS n_changes
FROM y
GROUP BY city, year, side
