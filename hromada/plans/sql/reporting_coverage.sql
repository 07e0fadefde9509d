-- Budgets, communities and lines per feed and month.
SELECT c.feed, c.rep_period, count(DISTINCT c.cod_budget) AS n_budgets,
       count(DISTINCT b.city) AS n_cities, count(*) AS n_rows
FROM ({{_current_feeds}}) c
LEFT JOIN budget_codes b ON b.cod_budget = c.cod_budget
GROUP BY c.feed, c.rep_period
