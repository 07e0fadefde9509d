-- Current credit lines: valid periods only, newest load per line, then the
-- largest executed amount.
WITH parsed AS (
    SELECT *,
           regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp
    FROM credit_lines
), valid AS (
    SELECT * EXCLUDE (tp, rep_period),
           make_date(CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                     CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS rep_period
    FROM parsed
    WHERE regexp_full_match(tp, '(0?[1-9]|1[0-2])\.([0-9]{4})')
)
SELECT rep_period, fund_typ, cod_budget, cod_cred_kk, cod_cred_kk_name, zat_amt, plans_amt, fakt_amt, faktbn_amt,
       done_corr_year_pct, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY cod_budget, rep_period, fund_typ, cod_cred_kk
                                 ORDER BY loaded_at DESC, fakt_amt DESC NULLS LAST,
                                          zat_amt DESC NULLS LAST,
                                          plans_amt DESC NULLS LAST,
                                          faktbn_amt DESC NULLS LAST,
                                          done_corr_year_pct DESC NULLS LAST,
                                          cod_cred_kk_name DESC NULLS LAST) AS rn
    FROM valid
)
WHERE rn = 1
