-- Current income and expense lines with their level-1 and level-2 labels.
SELECT l.*, r1.name_type AS label_l1, r2.name_type AS label_l2
FROM ({{_current_ledger}}) l
LEFT JOIN ({{_rules}}) r1 ON r1.level = 1 AND r1.categ = l.side AND l.code > r1.lo AND l.code <= r1.break_end
LEFT JOIN ({{_rules}}) r2 ON r2.level = 2 AND r2.categ = l.side AND l.code > r2.lo AND l.code <= r2.break_end
