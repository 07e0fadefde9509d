-- Lineage groups of budget codes: connected components of the code-form links.
WITH RECURSIVE codes AS (SELECT DISTINCT cod_budget FROM budget_codes),
links AS (
    SELECT a.cod_budget AS src, b.cod_budget AS dst
    FROM codes a JOIN codes b ON b.cod_budget = a.cod_budget || '0'
    UNION ALL
    SELECT a.cod_budget, b.cod_budget
    FROM codes a JOIN codes b
      ON length(a.cod_budget) = 10 AND length(b.cod_budget) = 10
     AND a.cod_budget LIKE '%00' AND b.cod_budget LIKE '%10'
     AND substr(a.cod_budget, 1, 8) = substr(b.cod_budget, 1, 8)
), edges AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reach(src, dst) AS (
    SELECT cod_budget, cod_budget FROM codes
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), groups AS (
    SELECT src AS cod_budget, min(dst) AS group_id, count(DISTINCT dst) AS group_size
    FROM reach GROUP BY src
)
SELECT g.cod_budget, g.group_id, g.group_size,
       (SELECT list(DISTINCT b.city ORDER BY b.city)
        FROM reach r JOIN budget_codes b ON b.cod_budget = r.dst
        WHERE r.src = g.cod_budget) AS cities
FROM groups g
