-- Budget statement per community and month: current 'T' lines with a known
-- budget code, level-1 labels from the range rules, signed sums in millions.
WITH raw AS (
    SELECT 'INC' AS side, cod_budget, fund_typ, cod_inco AS code, fakt_amt, loaded_at,
           regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp
    FROM income_lines
    UNION ALL
    SELECT 'EXP' AS side, cod_budget, fund_typ, cod_cons_ek AS code, fakt_amt, loaded_at,
           regexp_replace(rep_period, '^\s+|\s+$', '', 'g') AS tp
    FROM expense_lines
), parsed AS (
    SELECT *,
           make_date(CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 2) AS INTEGER),
                     CAST(regexp_extract(tp, '^(0?[1-9]|1[0-2])\.([0-9]{4})$', 1) AS INTEGER), 1) AS period
    FROM raw
    WHERE regexp_full_match(tp, '(0?[1-9]|1[0-2])\.([0-9]{4})')
), cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY side, cod_budget, period, fund_typ, code
                                     ORDER BY loaded_at DESC, fakt_amt DESC NULLS LAST) AS rn
        FROM parsed
    ) WHERE rn = 1
), rules AS (
    SELECT level, categ, name_type, break_end,
           coalesce(lag(break_end) OVER (PARTITION BY level, categ ORDER BY break_end, rule_id), 0) AS lo
    FROM code_ranges
), labelled AS (
    SELECT c.*, r.name_type AS label
    FROM cur c
    LEFT JOIN rules r
      ON r.level = 1 AND r.categ = c.side AND c.code > r.lo AND c.code <= r.break_end
), used AS (
    SELECT b.city, l.period AS rep_period, l.label,
           CASE WHEN l.side = 'EXP' THEN -l.fakt_amt ELSE l.fakt_amt END AS amt
    FROM labelled l
    JOIN budget_codes b ON b.cod_budget = l.cod_budget
    WHERE l.fund_typ = 'T'
), long AS (
    SELECT city, rep_period, label,
           CASE WHEN count(*) = count(amt) THEN sum(amt) END AS v
    FROM used
    GROUP BY city, rep_period, label
), wide AS (
    SELECT city, rep_period,
           max(CASE WHEN label = 'Tax revenues' THEN v END) AS tax_revenues,
           max(CASE WHEN label = 'Non-tax revenues' THEN v END) AS non_tax_revenues,
           max(CASE WHEN label = 'Capital revenues' THEN v END) AS capital_revenues,
           max(CASE WHEN label = 'Incoming transfers' THEN v END) AS incoming_transfers,
           max(CASE WHEN label = 'Staff costs' THEN v END) AS staff_costs,
           max(CASE WHEN label = 'Purchases of materials' THEN v END) AS purchases_of_materials,
           max(CASE WHEN label = 'Other opex' THEN v END) AS other_opex,
           max(CASE WHEN label = 'Utility payments' THEN v END) AS utility_payments,
           max(CASE WHEN label = 'Capex' THEN v END) AS capex,
           coalesce(max(CASE WHEN label = 'Interest' THEN v END), 0) AS interest,
           max(CASE WHEN label = 'Outgoing transfers' THEN v END) AS outgoing_transfers,
           max(CASE WHEN label IS NULL THEN v END) AS unclassified
    FROM long
    GROUP BY city, rep_period
)
SELECT city, rep_period,
       CAST(tax_revenues AS DOUBLE) / 1e6 AS tax_revenues,
       CAST(non_tax_revenues AS DOUBLE) / 1e6 AS non_tax_revenues,
       CAST(capital_revenues AS DOUBLE) / 1e6 AS capital_revenues,
       CAST(incoming_transfers AS DOUBLE) / 1e6 AS incoming_transfers,
       CAST(staff_costs AS DOUBLE) / 1e6 AS staff_costs,
       CAST(purchases_of_materials AS DOUBLE) / 1e6 AS purchases_of_materials,
       CAST(other_opex AS DOUBLE) / 1e6 AS other_opex,
       CAST(utility_payments AS DOUBLE) / 1e6 AS utility_payments,
       CAST(capex AS DOUBLE) / 1e6 AS capex,
       CAST(interest AS DOUBLE) / 1e6 AS interest,
       CAST(outgoing_transfers AS DOUBLE) / 1e6 AS outgoing_transfers,
       CAST(unclassified AS DOUBLE) / 1e6 AS unclassified
FROM wide
