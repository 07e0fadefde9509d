-- Known codes one inserted, removed or replaced character away from each unknown code.
WITH used AS (
    SELECT cod_budget, count(*) AS n_rows
    FROM (SELECT cod_budget FROM income_lines UNION ALL SELECT cod_budget FROM expense_lines
          UNION ALL SELECT cod_budget FROM financing_lines UNION ALL SELECT cod_budget FROM credit_lines)
    WHERE cod_budget NOT IN (SELECT cod_budget FROM budget_codes)
    GROUP BY cod_budget
), near AS (
    SELECT u.cod_budget, u.n_rows, b.cod_budget AS candidate, b.city
    FROM used u LEFT JOIN budget_codes b ON levenshtein(u.cod_budget, b.cod_budget) = 1
)
SELECT cod_budget, coalesce(list(DISTINCT candidate ORDER BY candidate) FILTER (WHERE candidate IS NOT NULL), []) AS candidates,
       CASE WHEN count(DISTINCT candidate) = 1 THEN min(candidate) END AS repaired_code,
       CASE WHEN count(DISTINCT city) = 1 THEN min(city) END AS city, any_value(n_rows) AS n_rows
FROM near GROUP BY cod_budget
