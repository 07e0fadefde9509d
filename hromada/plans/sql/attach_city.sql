-- Every raw expense row with its community by exact budget-code text.
SELECT e.rep_period, e.fund_typ, e.cod_budget, e.cod_cons_ek, e.fakt_amt, e.loaded_at, b.city
FROM expense_lines e
LEFT JOIN budget_codes b ON b.cod_budget = e.cod_budget
