-- Rows, budgets and invalid periods per feed and UTC load date, over every row.
SELECT feed, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS n_rows,
       count(DISTINCT cod_budget) AS n_budgets,
       count(*) FILTER (WHERE rep_period IS NULL) AS n_invalid_period
FROM ({{_valid_feed_rows}})
GROUP BY feed, CAST(timezone('UTC', loaded_at) AS DATE)
