-- Codes published under two or more names.
WITH n AS (
    SELECT DISTINCT 'income_lines' AS feed, cod_inco AS code, name_inc AS name FROM income_lines
    WHERE cod_inco IS NOT NULL AND name_inc IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'expense_lines', cod_cons_ek, cod_cons_ek_name FROM expense_lines
    WHERE cod_cons_ek IS NOT NULL AND cod_cons_ek_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'financing_lines', cod_fina, name_fin FROM financing_lines
    WHERE cod_fina IS NOT NULL AND name_fin IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'credit_lines', cod_cred_kk, cod_cred_kk_name FROM credit_lines
    WHERE cod_cred_kk IS NOT NULL AND cod_cred_kk_name IS NOT NULL
)
SELECT feed, code, count(*) AS n_raw,
       count(DISTINCT lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS n_normalized,
       list(name ORDER BY name) AS names
FROM n
GROUP BY feed, code
HAVING count(*) >= 2
