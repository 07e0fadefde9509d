-- Re-published income and expense budget-months and the lines whose amount changed.
WITH raw AS (
    SELECT 'income_lines' AS feed, cod_budget, fund_typ, cod_inco AS code, fakt_amt, loaded_at,
           regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp
    FROM income_lines
    UNION ALL
    SELECT 'expense_lines', cod_budget, fund_typ, cod_cons_ek, fakt_amt, loaded_at,
           regexp_replace(rep_period, '^\s+|\s+$', '', 'g')
    FROM expense_lines
), v AS (
    SELECT * EXCLUDE (tp),
           make_date(CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                     CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS rep_period
    FROM raw
    WHERE regexp_full_match(tp, '(0?[1-9]|1[0-2])\.([0-9]{4})')
), loads AS (
    SELECT feed, cod_budget, rep_period, count(DISTINCT loaded_at) AS n_loads,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM v GROUP BY feed, cod_budget, rep_period
    HAVING count(DISTINCT loaded_at) >= 2
), lines AS (
    SELECT feed, cod_budget, rep_period, fund_typ, code,
           first(fakt_amt ORDER BY loaded_at ASC, fakt_amt DESC NULLS LAST) AS first_amt,
           first(fakt_amt ORDER BY loaded_at DESC, fakt_amt DESC NULLS LAST) AS cur_amt
    FROM v GROUP BY feed, cod_budget, rep_period, fund_typ, code
), changed AS (
    SELECT feed, cod_budget, rep_period, count(*) FILTER (WHERE first_amt IS DISTINCT FROM cur_amt) AS n_changed
    FROM lines GROUP BY feed, cod_budget, rep_period
)
SELECT l.feed, l.cod_budget, l.rep_period, l.n_loads, l.first_loaded_at, l.last_loaded_at,
       coalesce(c.n_changed, 0) AS n_changed
FROM loads l LEFT JOIN changed c USING (feed, cod_budget, rep_period)
