-- Long statement over the coarse categories with an explicit position.
WITH v AS (
    SELECT b.city, l.rep_period, l.label_l1 AS label, o.type_order,
           CASE WHEN count(*) = count(l.fakt_amt)
                THEN CAST(sum(CASE WHEN l.side = 'EXP' THEN -l.fakt_amt ELSE l.fakt_amt END) AS DOUBLE) / 1e6 END AS value
    FROM ({{_labelled_ledger}}) l
    JOIN budget_codes b ON b.cod_budget = l.cod_budget
    LEFT JOIN ({{_label_order}}) o ON o.level = 1 AND o.name_type = l.label_l1
    WHERE l.fund_typ = 'T'
    GROUP BY b.city, l.rep_period, l.label_l1, o.type_order
)
SELECT *, row_number() OVER (ORDER BY city, rep_period, type_order NULLS LAST) AS position
FROM v
