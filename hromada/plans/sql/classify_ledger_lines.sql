-- Every current line with its coarse and fine label.
SELECT side, cod_budget, rep_period, fund_typ, code, fakt_amt, label_l1, label_l2
FROM ({{_labelled_ledger}})
