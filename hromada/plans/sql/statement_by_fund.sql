-- Total revenues and current surplus for funds C, S and T separately.
WITH raw AS (
    SELECT 'INC' AS side, cod_budget, fund_typ, cod_inco AS code, fakt_amt, rep_period FROM ({{ingest_income_feed}})
    UNION ALL
    SELECT 'EXP', cod_budget, fund_typ, cod_cons_ek, fakt_amt, rep_period FROM ({{ingest_expense_feed}})
), labelled AS (
    SELECT r.*, x.name_type AS label
    FROM raw r
    LEFT JOIN ({{_rules}}) x ON x.level = 1 AND x.categ = r.side AND r.code > x.lo AND r.code <= x.break_end
), long AS (
    SELECT b.city, l.rep_period, l.fund_typ, l.label,
           CASE WHEN count(*) = count(l.fakt_amt)
                THEN sum(CASE WHEN l.side = 'EXP' THEN -l.fakt_amt ELSE l.fakt_amt END) END AS v
    FROM labelled l
    JOIN budget_codes b ON b.cod_budget = l.cod_budget
    WHERE l.fund_typ IN ('C', 'S', 'T')
    GROUP BY b.city, l.rep_period, l.fund_typ, l.label
)
SELECT city, rep_period, fund_typ,
       CAST(coalesce(sum(v) FILTER (WHERE label IN ('Tax revenues', 'Non-tax revenues', 'Incoming transfers')), 0)
            AS DOUBLE) / 1e6 AS total_revenues,
       CAST(coalesce(sum(v) FILTER (WHERE label IS NULL OR label NOT IN ('Capital revenues', 'Capex')), 0)
            AS DOUBLE) / 1e6 AS current_surplus
FROM long
GROUP BY city, rep_period, fund_typ
