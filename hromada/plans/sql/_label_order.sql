-- Report position of every label within its level: income first, then by first rule.
SELECT level, name_type,
       CAST(row_number() OVER (PARTITION BY level
                               ORDER BY CASE categ WHEN 'INC' THEN 0 WHEN 'EXP' THEN 1 ELSE 2 END,
                                        categ, first_rule) AS INTEGER) AS type_order
FROM (SELECT level, categ, name_type, min(rule_id) AS first_rule FROM code_ranges GROUP BY level, categ, name_type)
