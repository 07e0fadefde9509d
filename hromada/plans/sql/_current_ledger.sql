-- Current income and expense lines in one shape: side, cod_budget, rep_period,
-- fund_typ, code, fakt_amt, zat_amt.
SELECT 'INC' AS side, cod_budget, rep_period, fund_typ, cod_inco AS code, fakt_amt, zat_amt
FROM ({{ingest_income_feed}})
UNION ALL
SELECT 'EXP' AS side, cod_budget, rep_period, fund_typ, cod_cons_ek AS code, fakt_amt, zat_amt
FROM ({{ingest_expense_feed}})
