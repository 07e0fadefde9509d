-- Current rows of the four feeds: feed, cod_budget, rep_period.
SELECT 'income_lines' AS feed, cod_budget, rep_period FROM ({{ingest_income_feed}})
UNION ALL SELECT 'expense_lines', cod_budget, rep_period FROM ({{ingest_expense_feed}})
UNION ALL SELECT 'financing_lines', cod_budget, rep_period FROM ({{ingest_financing_feed}})
UNION ALL SELECT 'credit_lines', cod_budget, rep_period FROM ({{ingest_credit_feed}})
