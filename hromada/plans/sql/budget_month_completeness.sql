-- Which of the four feeds arrived for each budget and month.
WITH p AS (SELECT DISTINCT feed, cod_budget, rep_period FROM ({{_valid_feed_rows}}) WHERE rep_period IS NOT NULL)
SELECT cod_budget, rep_period,
       bool_or(feed = 'income_lines') AS has_income,
       bool_or(feed = 'expense_lines') AS has_expense,
       bool_or(feed = 'financing_lines') AS has_financing,
       bool_or(feed = 'credit_lines') AS has_credit,
       CAST(count(DISTINCT feed) AS INTEGER) AS n_feeds
FROM p
GROUP BY cod_budget, rep_period
