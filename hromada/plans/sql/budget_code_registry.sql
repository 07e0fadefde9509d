-- Per community name: its codes, old and new forms, malformed codes.
SELECT city, count(*) AS n_codes,
       list(cod_budget ORDER BY cod_budget) AS codes,
       count(*) FILTER (WHERE length(cod_budget) = 10) AS n_old,
       count(*) FILTER (WHERE length(cod_budget) = 11) AS n_new,
       coalesce(list(cod_budget ORDER BY cod_budget)
                FILTER (WHERE NOT regexp_full_match(cod_budget, '[0-9]{10,11}')), []) AS bad_codes
FROM budget_codes
GROUP BY city
