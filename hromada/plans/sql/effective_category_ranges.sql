-- Effective inclusive code ranges per label, neighbours with one label merged.
WITH r AS (SELECT * FROM ({{_rules}}) WHERE break_end > lo),
s AS (
    SELECT *, lag(name_type) OVER (PARTITION BY level, categ ORDER BY break_end, rule_id) AS prev_label FROM r
), g AS (
    SELECT *, sum(CASE WHEN prev_label IS NOT DISTINCT FROM name_type THEN 0 ELSE 1 END)
                  OVER (PARTITION BY level, categ ORDER BY break_end, rule_id ROWS UNBOUNDED PRECEDING) AS grp
    FROM s
)
SELECT g.level, g.categ, g.name_type, CAST(min(g.lo) + 1 AS INTEGER) AS code_from,
       CAST(max(g.break_end) AS INTEGER) AS code_to, o.type_order
FROM g
JOIN ({{_label_order}}) o ON o.level = g.level AND o.name_type = g.name_type
GROUP BY g.level, g.categ, g.name_type, g.grp, o.type_order
