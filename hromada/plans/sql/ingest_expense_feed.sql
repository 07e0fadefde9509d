-- Current expense lines: valid periods only, newest load per line, then the
-- largest executed amount.
WITH parsed AS (
    SELECT *,
           regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp
    FROM expense_lines
), valid AS (
    SELECT * EXCLUDE (tp, rep_period),
           make_date(CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                     CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS rep_period
    FROM parsed
    WHERE regexp_full_match(tp, '(0?[1-9]|1[0-2])\.([0-9]{4})')
)
SELECT rep_period, fund_typ, cod_budget, cod_cons_ek, cod_cons_ek_name, zat_amt, plans_amt, fakt_amt, fakt_v2mb_amt, faktsik_amt, faktsik_v2mb_amt, faktspp_amt, faktspp_v2mb_amt, faktsid_amt, faktsid_v2mb_amt,
       done_corr_year_pct, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY cod_budget, rep_period, fund_typ, cod_cons_ek
                                 ORDER BY loaded_at DESC, fakt_amt DESC NULLS LAST,
                                          zat_amt DESC NULLS LAST,
                                          plans_amt DESC NULLS LAST,
                                          fakt_v2mb_amt DESC NULLS LAST,
                                          faktsik_amt DESC NULLS LAST,
                                          faktsik_v2mb_amt DESC NULLS LAST,
                                          faktspp_amt DESC NULLS LAST,
                                          faktspp_v2mb_amt DESC NULLS LAST,
                                          faktsid_amt DESC NULLS LAST,
                                          faktsid_v2mb_amt DESC NULLS LAST,
                                          done_corr_year_pct DESC NULLS LAST,
                                          cod_cons_ek_name DESC NULLS LAST) AS rn
    FROM valid
)
WHERE rn = 1
