-- Lines added up along the code tree, subtotal rows left out and compared with their parts.
WITH used AS (
    SELECT row_number() OVER () AS line, b.city, l.cod_budget, l.rep_period, l.side, l.code, l.fakt_amt
    FROM ({{_current_ledger}}) l JOIN budget_codes b USING (cod_budget)
    WHERE l.fund_typ = 'T'
), above AS (
    SELECT DISTINCT u.line, u.city, u.cod_budget, u.rep_period, u.side, u.fakt_amt, u.code - u.code % s.span AS code
    FROM used u
    JOIN (VALUES ('INC', 10000000), ('INC', 1000000), ('INC', 10000), ('INC', 100),
                 ('EXP', 1000), ('EXP', 100), ('EXP', 10)) s(side, span) ON s.side = u.side
    WHERE u.code % s.span <> 0
      AND CASE u.side WHEN 'INC' THEN u.code BETWEEN 10000000 AND 99999999 ELSE u.code BETWEEN 1000 AND 9999 END
), marked AS (
    SELECT u.*, EXISTS (SELECT 1 FROM above a WHERE a.side = u.side AND a.cod_budget = u.cod_budget
                        AND a.rep_period = u.rep_period AND a.code = u.code) AS is_subtotal
    FROM used u
), nodes AS (
    SELECT city, cod_budget, rep_period, side, code, fakt_amt, is_subtotal FROM marked
    UNION ALL
    SELECT a.city, a.cod_budget, a.rep_period, a.side, a.code, a.fakt_amt, false
    FROM above a JOIN marked m USING (line) WHERE NOT m.is_subtotal
), budgets AS (
    SELECT city, cod_budget, rep_period, side, code, sum(fakt_amt) FILTER (WHERE NOT is_subtotal) AS amount,
           count(*) FILTER (WHERE is_subtotal) AS n_subtotals, sum(fakt_amt) FILTER (WHERE is_subtotal) AS published
    FROM nodes GROUP BY city, cod_budget, rep_period, side, code
)
SELECT city, rep_period, side, code, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount,
       CAST(sum(n_subtotals) AS BIGINT) AS n_subtotals,
       CAST(sum(CASE WHEN n_subtotals > 0 THEN coalesce(published, 0) - coalesce(amount, 0) END) AS DECIMAL(38, 2)) AS subtotal_gap
FROM budgets GROUP BY city, rep_period, side, code
