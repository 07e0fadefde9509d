-- Order, overlaps and gaps of the rules per level and side, in rule_id order.
WITH r AS (
    SELECT *, lag(break_end) OVER (PARTITION BY level, categ ORDER BY rule_id) AS prev_end
    FROM code_ranges
)
SELECT level, categ, count(*) AS n_rules, count(DISTINCT name_type) AS n_labels,
       sum(CASE WHEN prev_end IS NOT NULL AND break_end <= prev_end THEN 1 ELSE 0 END) = 0 AS ordered,
       CAST(sum(CASE WHEN prev_end IS NOT NULL AND break_start <= prev_end THEN 1 ELSE 0 END) AS BIGINT) AS overlaps,
       CAST(sum(CASE WHEN prev_end IS NOT NULL AND break_start > prev_end + 1 THEN 1 ELSE 0 END) AS BIGINT) AS gaps,
       max(break_end) AS max_code
FROM r
GROUP BY level, categ
