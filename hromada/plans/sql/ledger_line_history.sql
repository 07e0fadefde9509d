-- Versions of each income and expense line: loads that changed an amount.
WITH raw AS (
    SELECT 'income_lines' AS feed, regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp, cod_budget, fund_typ,
           cod_inco AS code, zat_amt, plans_amt, fakt_amt, loaded_at FROM income_lines
    UNION ALL
    SELECT 'expense_lines', regexp_replace(rep_period, '^\s+|\s+$', '', 'g'), cod_budget, fund_typ,
           cod_cons_ek, zat_amt, plans_amt, fakt_amt, loaded_at FROM expense_lines
), loads AS (
    SELECT feed, cod_budget, CAST(strptime(tp, '%m.%Y') AS DATE) AS rep_period, fund_typ, code,
           zat_amt, plans_amt, fakt_amt, loaded_at
    FROM raw
    WHERE regexp_full_match(tp, '(0?[1-9]|1[0-2])\.([0-9]{4})')
    QUALIFY row_number() OVER (PARTITION BY feed, cod_budget, tp, fund_typ, code, loaded_at
                               ORDER BY fakt_amt DESC NULLS LAST, zat_amt DESC NULLS LAST, plans_amt DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM loads
    WINDOW line AS (PARTITION BY feed, cod_budget, rep_period, fund_typ, code ORDER BY loaded_at)
    QUALIFY row_number() OVER line = 1 OR zat_amt IS DISTINCT FROM lag(zat_amt) OVER line
         OR plans_amt IS DISTINCT FROM lag(plans_amt) OVER line OR fakt_amt IS DISTINCT FROM lag(fakt_amt) OVER line
)
SELECT feed, cod_budget, rep_period, fund_typ, code, CAST(row_number() OVER line AS INTEGER) AS version,
       zat_amt, plans_amt, fakt_amt, loaded_at AS valid_from, lead(loaded_at) OVER line AS valid_to
FROM starts
WINDOW line AS (PARTITION BY feed, cod_budget, rep_period, fund_typ, code ORDER BY loaded_at)
