-- Rows of the four feeds with a valid period (all versions): feed, cod_budget,
-- rep_period (date), loaded_at.
WITH raw AS (
    SELECT 'income_lines' AS feed, cod_budget, loaded_at, regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp FROM income_lines
    UNION ALL
    SELECT 'expense_lines', cod_budget, loaded_at, regexp_replace(rep_period, '^\s+|\s+$', '', 'g') FROM expense_lines
    UNION ALL
    SELECT 'financing_lines', cod_budget, loaded_at, regexp_replace(rep_period, '^\s+|\s+$', '', 'g') FROM financing_lines
    UNION ALL
    SELECT 'credit_lines', cod_budget, loaded_at, regexp_replace(rep_period, '^\s+|\s+$', '', 'g') FROM credit_lines
)
SELECT feed, cod_budget, loaded_at,
       CASE WHEN regexp_full_match(tp, '(0?[1-9]|1[0-2])\.([0-9]{4})') THEN
           make_date(CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                     CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) END AS rep_period
FROM raw
