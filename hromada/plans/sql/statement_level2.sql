-- Long statement over the fine categories, signed millions.
SELECT b.city, l.rep_period,
       CASE WHEN l.label_l2 IS NOT NULL THEN l.side END AS categ,
       l.label_l2 AS label, o.type_order,
       CASE WHEN count(*) = count(l.fakt_amt)
            THEN CAST(sum(CASE WHEN l.side = 'EXP' THEN -l.fakt_amt ELSE l.fakt_amt END) AS DOUBLE) / 1e6 END AS value
FROM ({{_labelled_ledger}}) l
JOIN budget_codes b ON b.cod_budget = l.cod_budget
LEFT JOIN ({{_label_order}}) o ON o.level = 2 AND o.name_type = l.label_l2
WHERE l.fund_typ = 'T'
GROUP BY b.city, l.rep_period, CASE WHEN l.label_l2 IS NOT NULL THEN l.side END, l.label_l2, o.type_order
