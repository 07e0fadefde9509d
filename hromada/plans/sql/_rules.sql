-- Classification rules with the lower end of each right-closed range.
SELECT level, categ, name_type, rule_id, break_end,
       coalesce(lag(break_end) OVER (PARTITION BY level, categ ORDER BY break_end, rule_id), 0) AS lo
FROM code_ranges
