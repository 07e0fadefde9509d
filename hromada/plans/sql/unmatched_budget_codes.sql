-- Feed budget codes the lookup does not know.
SELECT feed, cod_budget, count(*) AS n_rows, min(rep_period) AS first_period, max(rep_period) AS last_period
FROM ({{_valid_feed_rows}})
WHERE cod_budget NOT IN (SELECT cod_budget FROM budget_codes)
GROUP BY feed, cod_budget
