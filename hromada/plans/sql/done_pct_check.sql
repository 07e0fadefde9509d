-- Current lines whose published execution percent disagrees with their amounts.
WITH cur AS (
    SELECT 'income_lines' AS feed, cod_budget, rep_period, fund_typ, cod_inco AS code, zat_amt, fakt_amt, done_corr_year_pct
    FROM ({{ingest_income_feed}})
    UNION ALL
    SELECT 'expense_lines', cod_budget, rep_period, fund_typ, cod_cons_ek, zat_amt, fakt_amt, done_corr_year_pct
    FROM ({{ingest_expense_feed}})
    UNION ALL
    SELECT 'financing_lines', cod_budget, rep_period, fund_typ, cod_fina, zat_amt, fakt_amt, done_corr_year_pct
    FROM ({{ingest_financing_feed}})
    UNION ALL
    SELECT 'credit_lines', cod_budget, rep_period, fund_typ, cod_cred_kk, zat_amt, fakt_amt, done_corr_year_pct
    FROM ({{ingest_credit_feed}})
)
SELECT feed, cod_budget, rep_period, fund_typ, code, done_corr_year_pct AS reported,
       100.0 * CAST(fakt_amt AS DOUBLE) / CAST(zat_amt AS DOUBLE) AS recomputed
FROM cur
WHERE done_corr_year_pct IS NOT NULL AND zat_amt IS NOT NULL AND fakt_amt IS NOT NULL AND zat_amt <> 0
  AND abs(done_corr_year_pct - 100.0 * CAST(fakt_amt AS DOUBLE) / CAST(zat_amt AS DOUBLE)) > 0.01
